import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm.quality import isotonic_steps, keep_good, quality_scores, text_statistics
from tests.llm.corpus import ODD, crowded, frame

LABELS = "doc_id bigint, quality int"


def test_isotonic_levels_are_the_best_monotone_fit():
    draw = np.random.default_rng(1)
    weight, total = np.ones(40), draw.integers(0, 2, 40).astype(float)
    at, level = isotonic_steps(weight, total, np.arange(40.0))
    assert (np.diff(level) >= 0).all() and (np.diff(at) > 0).all()
    # The fit at k is the largest, over starts, of the smallest mean, over ends, of a stretch around k.
    best = [max(min(total[a : b + 1].mean() for b in range(k, 40)) for a in range(k + 1)) for k in range(40)]
    assert len(set(np.round(best, 9))) == len(at)


def test_held_out_accuracy(spark, tables_mid):
    docs, labels = (spark.read.parquet(os.path.join(tables_mid, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality_scores(docs, labels)
    assert found.count() == docs.count() and found.where("score not between 0 and 1 or score is null").count() == 0
    held = found.where("held_out").join(labels, "doc_id")
    right, n = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 80 and right > 0.93
    assert found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 3 == 1)).count() == 0


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "a b"), (1, "repeated id")]
    labels = frame(spark, [(0, 0), (1, 1), (1, 0), (4, 1), (5, None), (None, 1), (8, 0), (9, 1), (99, 1)], LABELS)
    docs = crowded(frame(spark, rows))
    found = quality_scores(docs, labels)
    assert found.count() == len(rows) and found.where("score between 0 and 1").count() == len(rows)
    assert keep_good(docs, labels).columns == docs.columns
    assert {r.score for r in quality_scores(docs, frame(spark, [], LABELS)).collect()} == {0.5}
    assert quality_scores(frame(spark, []), labels).count() == 0 == keep_good(frame(spark, []), labels).count()


def test_statistics_of_known_texts():
    x = text_statistics(pa.array(["AB cd.", None, "go go go go"]))
    assert x.shape[0] == 3 and np.isfinite(x).all()
    assert x[0][3:6] == pytest.approx([2 / 6, 2 / 6, 0]) and x[2][-1] == pytest.approx(3 / 4)
