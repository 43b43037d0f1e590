"""Streaming jobs: a few landed batches with a restart in between must give
the batch results, with nothing lost or counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cinelake.plans import enrichment as eplan
from cinelake.plans import movies as mplan
from cinelake.streaming.current_table import bucket_places, merge_batch, read_current
from cinelake.streaming.jobs import read_latest, start_api_upsert


def feed(chunks, landing, start):
    query = start()
    for i, chunk in enumerate(chunks):
        if i == len(chunks) // 2:
            query.stop()
            query = start()
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"chunk-{i:05d}"))
        query.processAllAvailable()
    query.stop()


def test_api_upsert_matches_batch_latest(spark, scratch_dir, tables_small):
    raw = spark.read.parquet(os.path.join(tables_small, "api_raw.parquet"))
    days = [r["dt"] for r in raw.select("dt").distinct().orderBy("dt").collect()][:6]
    chunks = [raw.where(F.col("dt") == d) for d in days]
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    feed(chunks, landing, lambda: start_api_upsert(spark, landing, table, ckpt))
    subset = raw.where(F.col("dt").isin(days))
    got = sorted(map(str, read_latest(spark, table).collect()))
    want = sorted(map(str, eplan.latest_per_film(eplan.film_snapshots(mplan.clean_api_trusted(subset))).collect()))
    assert got == want


def test_replayed_batch_changes_nothing(spark, scratch_dir, tables_small):
    raw = spark.read.parquet(os.path.join(tables_small, "api_raw.parquet"))
    day = raw.select("dt").distinct().orderBy("dt").first()["dt"]
    chunk = raw.where(F.col("dt") == day)
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    # The same day landed twice (a re-delivered file) must give the same table.
    feed([chunk, chunk], landing, lambda: start_api_upsert(spark, landing, table, ckpt))
    got = sorted(map(str, read_latest(spark, table).collect()))
    want = sorted(map(str, eplan.latest_per_film(eplan.film_snapshots(mplan.clean_api_trusted(chunk))).collect()))
    assert got == want


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    def replace(current, updates):
        return updates if current is None else current.join(updates.select("k"), "k", "left_anti").unionByName(updates)

    def put(batch, rows):
        merge_batch(spark, scratch_dir, batch, spark.createDataFrame(rows, "k string, n int"), "k", replace, buckets=8)

    def now():
        return dict(map(tuple, read_current(spark, scratch_dir, "k string, n int").collect()))

    put(0, [])
    assert now() == {}
    put(1, [(str(k), k) for k in range(100)])
    before = bucket_places(spark, scratch_dir)
    assert before == dict.fromkeys(range(8), 1)
    for _ in range(2):  # the second time replays the batch
        put(2, [("7", -7), ("new", 0)])
        assert now() == {str(k): k for k in range(100)} | {"7": -7, "new": 0}
        after = bucket_places(spark, scratch_dir)
        assert 1 <= sum(after[b] != before[b] for b in after) <= 2
    put(3, [])
    assert bucket_places(spark, scratch_dir) == after
