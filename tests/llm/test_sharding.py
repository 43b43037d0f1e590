import random

from cinelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import ODD, crowded, frame


def check(rows, found, limit):
    assert sorted((str(r.doc_id), r.bytes) for r in found) == sorted((str(d), len((t or "").encode())) for d, t in rows)
    sums, texts = {}, {}
    for r in found:
        sums[r.shard] = sums.get(r.shard, 0) + r.bytes
        texts.setdefault(r.shard, []).append(r.bytes)
    assert all(sums[r.shard] == r.shard_bytes for r in found)
    assert all(s <= limit or len([b for b in texts[k] if b]) == 1 for k, s in sums.items())
    assert not any(a != b and b.startswith(a) for a in sums for b in sums)  # no shard's prefix leads to another
    return sums


def test_shards_fit_and_only_large_ones_split(spark):
    draw = random.Random(2)
    rows = [(i, "x" * draw.randint(0, 300)) for i in range(3000)]
    sums = check(rows, assign_shards(crowded(frame(spark, rows)), 20_000).collect(), 20_000)
    # Two halves of a split are together above the limit.
    for shard in sums:
        twin = shard[:-1] + ("1" if shard[-1] == "0" else "0")
        assert sum(v for k, v in sums.items() if k.startswith(shard[:-1])) > 20_000 or twin not in sums


def test_equal_rows_and_a_text_above_the_limit(spark):
    rows = [(7, "same text")] * 400 + [(None, None)] * 5 + [(i, t) for i, t in enumerate(ODD)] + [(99, "y" * 9000)]
    check(rows, assign_shards(frame(spark, rows), 1000).collect(), 1000)


def test_one_shard_and_no_rows(spark):
    assert {r.shard for r in assign_shards(frame(spark, [(1, "a"), (2, "b")])).collect()} == {""}
    assert assign_shards(frame(spark, [])).count() == 0


def test_written_shards_hold_all_rows(spark, scratch_dir):
    docs = crowded(frame(spark, [(i, "text %d" % i) for i in range(200)]))
    write_shards(docs, f"{scratch_dir}/shards", 500)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert "_shard" in back.columns and back.select("_shard").distinct().count() >= 4
    assert sorted(map(tuple, back.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))
