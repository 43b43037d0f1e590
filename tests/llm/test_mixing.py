import random

import pytest
from pyspark.sql import functions as F

from cinelake.llm.mixing import mix_plan, mixed, source_targets
from tests.llm.corpus import ODD, crowded, frame

DOCS = "doc_id bigint, text string, source string"


def water_fill(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, target, free = sum(sizes.values()), {}, set(names)
    while free:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        free -= above
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_stepwise_resharing(spark, seed):
    draw = random.Random(seed)
    sizes = {s: int(10 ** draw.uniform(0, 6)) for s in ["b", "a", "Z", "é", "\U0001f600", "￮", "", None][: 3 + seed * 2]} | {"none": 0}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (5, 2, 1), 3.0)
    want = water_fill(sizes, (5, 2, 1), 3)
    for source, _, target in found.collect():
        assert target == pytest.approx(want[source], rel=1e-9, abs=1e-6)


def test_taken_words_come_near_the_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(1, 60), draw.choice(["big", "big", "big", "mid", "small", None])) for i in range(6000)]
    plan = mix_plan(crowded(frame(spark, rows, DOCS)))
    by_source = {}
    for r in plan.collect():
        assert 0 <= r.copies <= 3 and r.size == len(rows[r.doc_id][1].split())
        taken, _ = by_source.get(r.source, (0, 0))
        by_source[r.source] = taken + r.size * r.copies, r.target
    for taken, target in by_source.values():
        assert taken == pytest.approx(target, rel=0.002)
    docs = crowded(frame(spark, rows, DOCS))
    out = mixed(docs)
    assert out.columns == docs.columns
    copies = {r.doc_id: r.copies for r in plan.collect() if r.copies}
    assert {r[0]: r[1] for r in out.groupBy("doc_id").count().collect()} == copies


def test_odd_texts_and_no_rows(spark):
    rows = [(i, t, "s" if i % 2 else None) for i, t in enumerate(ODD)] + [(None, "a b", "s"), (None, "a b", "s")]
    found = {r.doc_id: r.size for r in mix_plan(frame(spark, rows, DOCS)).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[5] == 2 and len(found) == len(ODD) + 1
    assert mix_plan(frame(spark, [], DOCS)).count() == 0 == mixed(frame(spark, [], DOCS)).count()
    assert {r.copies for r in mix_plan(frame(spark, [(1, None, "a"), (2, "", None)], DOCS)).collect()} == {0}


def test_sources_of_fifty_documents_meet_their_targets(spark, tables_mid):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet")
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    rows = mix_plan(docs).groupBy("source", "target").agg(taken, F.count("*").alias("n")).where("n >= 40").collect()
    assert len(rows) > 5
    assert all(r.taken == pytest.approx(r.target, rel=0.02) for r in rows)
