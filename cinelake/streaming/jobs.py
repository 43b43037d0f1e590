"""Streaming jobs: the current per-film table and running titles per country.

Both read files landing in a folder, keep their progress (and, for the
counts, their aggregation state) in a checkpoint folder, and merge every
micro-batch into a keyed current table. Restarting with the same
checkpoint resumes after the last committed batch without losing or
repeating any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans import catalog as cplan
from cinelake.plans import enrichment as eplan
from cinelake.plans import movies as mplan
from cinelake.sources import schemas
from cinelake.sources.files import ensure_folder
from cinelake.streaming.current_table import merge_batch, read_current

LATEST_SCHEMA = (
    "movie_id string, imdb_id string, tmdb_id bigint, dt date, title string, release_date string, "
    "notamedia double, numerovotos bigint, budget bigint, revenue bigint, popularity double, "
    "origin_country array<string>"
)
COUNTS_SCHEMA = "country string, total_titles bigint"


def start_api_upsert(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream landed API records into the current per-film table.

    Each micro-batch keeps the usable records (as the trusted store does)
    and is upserted with the latest-snapshot rule: a newer load day replaces
    a film's row, an older one never does. Exact repeats collapse in the
    upsert itself.
    """
    ensure_folder(spark, landing)
    stream = (
        spark.readStream.schema(schemas.API_RECORD)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        snapshots = eplan.film_snapshots(mplan.usable_api_records(batch))
        merge_batch(batch.sparkSession, table, batch_id, snapshots, "movie_id", eplan.merge_latest)

    return stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).start()


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current per-film table written by :func:`start_api_upsert`."""
    return read_current(spark, table, LATEST_SCHEMA).select(*eplan.LATEST_COLUMNS)


def _replace_counts(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    # Updated countries carry their new running totals; the rest keep theirs.
    fresh = updates.select("country", "total_titles")
    if current is None:
        return fresh
    return current.join(fresh.select("country"), "country", "left_anti").unionByName(fresh)


def start_country_counts(spark: SparkSession, landing: str, table: str, checkpoint: str) -> StreamingQuery:
    """Keep running title counts per country as catalog rows arrive.

    Arriving titles are cleaned and split into country tokens exactly as
    in the batch bridge; a streaming aggregation keeps the running counts
    in checkpointed state and emits only the countries a batch changed.
    """
    ensure_folder(spark, landing)
    titles = spark.readStream.schema(schemas.TITLES_RAW).option("recursiveFileLookup", True).parquet(landing)
    counts = cplan.titles_by_country(cplan.titles_clean(titles)).groupBy("country").agg(
        F.count(F.lit(1)).alias("total_titles")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table, batch_id, batch, "country", _replace_counts)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The running counts written by :func:`start_country_counts`."""
    return read_current(spark, table, COUNTS_SCHEMA).select("country", "total_titles")
