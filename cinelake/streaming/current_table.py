"""A keyed current table maintained from a stream's micro-batches.

Rows lie in buckets by the hash of their key, and a micro-batch rewrites only
the buckets that its keys fall into. Its version of the table, in
``<path>/versions/<batch id>``, holds these buckets and a list of where the
newest files of every bucket are. A batch starts from the newest version older
than itself, so replaying it after a failure gives the same version again, and
files that a reader may be using are never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.files import path_exists, write_parquet

BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> list[int]:
    root = f"{path}/versions"
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(n) for n in names if n.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/places/_SUCCESS")))


def version_path(path: str, version: int) -> str:
    return f"{path}/versions/{version:012d}"


def bucket_places(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """Which version holds the newest files of each bucket, in the newest version (older than ``before``)."""
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    if not versions:
        return {}
    return {r.bucket: r.version for r in spark.read.parquet(f"{version_path(path, versions[-1])}/places").collect()}


def _read(spark: SparkSession, path: str, places: dict[int, int]) -> DataFrame | None:
    files = [f"{version_path(path, version)}/rows/bucket={bucket}" for bucket, version in sorted(places.items())]
    return spark.read.parquet(*files) if files else None


def read_current(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """The newest complete version of the table, or an empty frame before the first rows."""
    rows = _read(spark, path, bucket_places(spark, path))
    return spark.createDataFrame([], empty_schema) if rows is None else rows


def merge_batch(
    spark: SparkSession,
    path: str,
    batch_id: int,
    updates: DataFrame,
    key: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> None:
    """Write version ``batch_id``: merge(current rows, updates) for the buckets of the updated keys.

    A table keeps the number of ``buckets`` it began with; choose it so that
    one bucket of the full table is a good amount to rewrite.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    updates = updates.persist()
    try:
        touched = {r.bucket for r in updates.select(bucket.alias("bucket")).distinct().collect()}
        places = bucket_places(spark, path, before=batch_id)
        version = version_path(path, batch_id)
        if touched:
            current = _read(spark, path, {b: v for b, v in places.items() if b in touched})
            merged = merge(current, updates).withColumn("bucket", bucket).hint("rebalance", "bucket")
            merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{version}/rows")
        places |= dict.fromkeys(touched, batch_id)
        write_parquet(spark.createDataFrame(sorted(places.items()), "bucket int, version bigint").coalesce(1), f"{version}/places")
    finally:
        updates.unpersist()
