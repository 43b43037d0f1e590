"""Closing the enrichment loop: films without a usable record are built, landed and added to the trusted store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.enrichment import candidates, enrich
from cinelake.jobs.movies import trusted_api
from cinelake.plans import enrichment as eplan
from cinelake.plans import movies as mplan
from cinelake.sources import schemas
from cinelake.sources.files import read_json, read_json_batches, write_dated_partition
from cinelake.sources.workspace import run_folder

REFRESH_DATE = "2026-03-05"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The trusted API records of a store partitioned by load day."""
    return spark.read.schema(schemas.API_RECORD).parquet(store).select(*schemas.API_RECORD.fieldNames())


def add_records(landed: DataFrame, store: str) -> None:
    """Add the usable records of ``landed`` to the store, each once, beside all that it already holds.

    Only records that the store lacks are appended, so adding the same files
    again changes nothing, also after a run that failed half way.
    """
    spark = landed.sparkSession
    new = mplan.usable_api_records(mplan.conform_api_records(landed))
    known = read_store(spark, store).join(new.select("id", "dt").distinct(), ["id", "dt"], "left_semi")
    fresh = new.subtract(known.select(*new.columns))
    fresh.write.mode("append").partitionBy("dt").parquet(store)


def load_landed(spark: SparkSession, folder: str, store: str, arrays: bool = False) -> DataFrame:
    """Add the usable records of landed JSON files to ``store`` and return it.

    Files hold one record per line, or with ``arrays`` one JSON array each.
    """
    add_records(read_json(spark, folder, schemas.API_RECORD, multiline=arrays), store)
    return read_store(spark, store)


def refresh_enrichment(spark: SparkSession, tables_dir: str, store: str, landing: str, run_date: str) -> DataFrame:
    """Build, land and load a record for every candidate film without a usable one in ``store``.

    Returns one row per such film: id, tmdb_id, the error of its details call
    and whether the store now holds a usable record. The others are what the
    next run tries again. Each run lands its files in a folder of its own.
    """
    wanted = eplan.pending_ids(candidates(spark, tables_dir), read_store(spark, store))
    folder = enrich(spark, tables_dir, f"{landing}/{uuid.uuid4().hex}", run_date, wanted)
    landed = read_json_batches(spark, folder, schemas.API_RECORD).drop("batch")
    add_records(landed, store)
    held = read_store(spark, store).select("id", F.lit(True).alias("loaded")).distinct()
    report = landed.select("id", "tmdb_id", F.col("details.erro").alias("details_erro"))
    return report.join(held, "id", "left").withColumn("loaded", F.coalesce("loaded", F.lit(False)))


def enrichment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the candidates that the landed API records still miss, and report what stays open."""
    root = run_folder(spark, "enrichment_refresh")
    store = f"{root}/trusted/api"
    write_dated_partition(trusted_api(spark, tables_dir), store, cluster=True)
    return refresh_enrichment(spark, tables_dir, store, f"{root}/landing", REFRESH_DATE)
