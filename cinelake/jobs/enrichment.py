"""Enrichment jobs: candidates, id resolution, record assembly, landing and
the current per-film table. Each takes (spark, tables_dir) unless noted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.movies import api_raw, movies_raw
from cinelake.operators.quality import check_columns
from cinelake.plans import enrichment as eplan
from cinelake.plans import movies as mplan
from cinelake.sources import schemas
from cinelake.sources.catalog import load_table
from cinelake.sources.files import (
    read_delimited_tolerant,
    read_parquet,
    read_json_batches,
    try_read_parquet,
    write_dated_partition,
    write_json_batches,
    write_parquet,
)
from cinelake.sources.workspace import run_folder

BATCH_SIZE = 100


def romance_candidates_from_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Candidate ids from the raw pipe-delimited film-credit file.

    Lines with too many fields are skipped; the job stops when a column it
    needs is missing.
    """
    text = read_delimited_tolerant(spark, path, sep=sep)
    check_columns(text, eplan.CANDIDATE_COLUMNS, path)
    return eplan.select_candidates(text)


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids from the raw film-credit table."""
    raw = check_columns(movies_raw(spark, tables_dir), eplan.CANDIDATE_COLUMNS, "movies_raw")
    return eplan.select_candidates(raw)


def resolve_imdb_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate with its first API film id (NULL when unresolved)."""
    return eplan.resolve_ids(candidates(spark, tables_dir), load_table(spark, tables_dir, "id_lookup"))


def enrich(spark: SparkSession, tables_dir: str, root: str, run_date: str, wanted: DataFrame | None = None) -> str:
    """Assemble one record per id of ``wanted``, or per candidate, and land them as dated JSON batches.

    The records come out of joins, whose row order inside a partition can
    change when a task is retried; they are staged as Parquet first so the
    batch numbering reads a deterministic input.
    """
    ids = f"{root}/_staging/ids-{run_date}"
    if wanted is None:
        wanted = candidates(spark, tables_dir)
    write_parquet(eplan.resolve_ids(wanted, load_table(spark, tables_dir, "id_lookup")), ids)
    resolved = spark.read.parquet(ids)
    records = eplan.enrich_records(resolved, load_table(spark, tables_dir, "responses"), run_date)
    staged = f"{root}/_staging/{run_date}"
    write_parquet(records, staged)
    return write_json_batches(spark.read.schema(schemas.API_RECORD).parquet(staged), root, run_date, size=BATCH_SIZE)


def enrich_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every candidate for today's run date and summarize the landed records."""
    run_date = _dt.date.today().isoformat()
    folder = enrich(spark, tables_dir, f"{run_folder(spark, 'enrich_candidates')}/landing", run_date)
    return eplan.enrichment_summary(read_json_batches(spark, folder, schemas.API_RECORD))


API_JSON_RUN_DATE = "2026-03-05"


def api_json_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed record as dated JSON batches and read back where each landed."""
    folder = write_json_batches(
        api_raw(spark, tables_dir), f"{run_folder(spark, 'api_json_batches')}/landing", API_JSON_RUN_DATE, size=BATCH_SIZE
    )
    return read_json_batches(spark, folder, schemas.API_RECORD).select("id", "tmdb_id", "dt", "batch")


def pending_enrichment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids without a usable landed record on any day."""
    return eplan.pending_ids(candidates(spark, tables_dir), api_raw(spark, tables_dir))


def upsert_current(spark: SparkSession, updates: DataFrame, current_path: str) -> DataFrame:
    """Merge snapshots into the current per-film table at ``current_path``.

    The merged table is written to a new version folder, so the version
    being read is never overwritten while it is read; the newest version
    is the current table.
    """
    from cinelake.sources.files import path_exists

    versions_root = f"{current_path}/versions"
    latest = _latest_version(spark, versions_root) if path_exists(spark, versions_root) else None
    current = try_read_parquet(spark, f"{versions_root}/{latest:012d}") if latest is not None else None
    merged = eplan.merge_latest(current, updates)
    nxt = 0 if latest is None else latest + 1
    out = f"{versions_root}/{nxt:012d}"
    write_parquet(merged, out)
    return spark.read.parquet(out).select(*eplan.LATEST_COLUMNS)


def _latest_version(spark: SparkSession, versions_root: str) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(versions_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    numbers = [int(n) for n in names if n.isdigit()]
    return max(numbers) if numbers else None


def api_latest_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the usable snapshots into the current per-film table and read it back.

    Exact repeats of a record cannot change which record is latest, so
    their removal is left to the upsert itself.
    """
    snapshots = eplan.film_snapshots(mplan.usable_api_records(api_raw(spark, tables_dir)))
    return upsert_current(spark, snapshots, f"{run_folder(spark, 'api_latest_per_film')}/current")


def api_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the change in votes and popularity between its first and latest load day."""
    return eplan.snapshot_drift(eplan.film_snapshots(mplan.usable_api_records(api_raw(spark, tables_dir))))


def api_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed endpoint calls per endpoint and error value."""
    return eplan.api_error_summary(api_raw(spark, tables_dir))


def load_api_day(spark: SparkSession, landed: str, store: str, day: str) -> None:
    """Clean one load day's records and write them to that day's partition only.

    ``landed`` is partitioned by day, so reading one day prunes to its folder.
    """
    day_rows = read_parquet(spark, landed, dt=day).select(*[f.name for f in schemas.API_RECORD.fields])
    write_dated_partition(mplan.clean_api_trusted(day_rows), store, day)


def api_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each day in order into a dated store, reload the last day, and count each partition.

    The landed records are first filed by load day in one pass; each daily
    load then reads only its own partition instead of the whole input.
    """
    root = run_folder(spark, "api_daily_partitions")
    landed, store = f"{root}/landed/api", f"{root}/trusted/api"
    write_dated_partition(api_raw(spark, tables_dir), landed, cluster=True)
    # One row per load day: a bounded list, one load per day as a daily run does.
    days = [r["dt"].isoformat() for r in spark.read.parquet(landed).select("dt").distinct().orderBy("dt").collect() if r["dt"] is not None]
    for day in days:
        load_api_day(spark, landed, store, day)
    if days:
        load_api_day(spark, landed, store, days[-1])
    return spark.read.parquet(store).groupBy("dt").agg(F.count(F.lit(1)).alias("rows")).orderBy("dt")
