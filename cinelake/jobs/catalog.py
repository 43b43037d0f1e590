"""Catalog jobs: each takes (spark, tables_dir) and returns its result.

Jobs that replace tables or write reports do so under a fresh run folder of
the shared workspace and return what they wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinelake.operators.quality import check_columns
from cinelake.plans import catalog as plan
from cinelake.sources.catalog import export_tables, load_table, replace_table, replace_table_counted
from cinelake.sources.files import read_csv_inferred, read_csv_report, write_clustered, write_csv, write_parquet
from cinelake.sources.workspace import run_folder

log = logging.getLogger("cinelake.catalog")

REQUIRED_TITLE_COLUMNS = ["show_id", "type", "cast", "country", "date_added", "listed_in"]

TOP_COUNTRIES_SCHEMA = StructType([StructField("country", StringType()), StructField("total_titles", LongType())])
TREND_SCHEMA = StructType([StructField("year_month", StringType()), StructField("total_titles", LongType())])
TYPE_SCHEMA = StructType([StructField("type", StringType()), StructField("total", LongType())])
CAST_SCHEMA = StructType([StructField("person", StringType()), StructField("appearances", LongType())])


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_columns(load_table(spark, tables_dir, "titles_raw"), REQUIRED_TITLE_COLUMNS, "titles_raw")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.titles_clean(_raw(spark, tables_dir))


def _report(spark: SparkSession, df: DataFrame, path: str, schema: StructType, order, single_file: bool) -> DataFrame:
    write_csv(df, path, single_file=single_file)
    return read_csv_report(spark, path, schema).orderBy(*order)


def catalog_ingest(spark: SparkSession, csv_path: str, table_root: str, table_name: str = "titles_raw") -> DataFrame:
    """Load the quoted comma-separated catalog file into the raw titles table.

    Stops when the file is missing, reads it inferring types over the whole
    file, logs its row and column counts and its column positions, names
    and types, then drops and recreates the named table.
    """
    from cinelake.sources.files import path_exists

    if not path_exists(spark, csv_path):
        raise FileNotFoundError(f"catalog file not found: {csv_path}")
    raw = read_csv_inferred(spark, csv_path)
    table = replace_table(raw, table_name, f"{table_root}/{table_name}")
    rows = table.count()
    log.info("%s: %d rows, %d columns", table_name, rows, len(table.columns))
    for i, f in enumerate(table.schema.fields, start=1):
        log.info("%s column %d: %s %s", table_name, i, f.name, f.dataType.simpleString())
    return table


def titles_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned titles, written as the ``titles_clean`` table and read back."""
    root = run_folder(spark, "titles_clean")
    return replace_table(_clean(spark, tables_dir), "titles_clean", f"{root}/titles_clean")


def titles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-country bridge, written as the ``titles_by_country`` table."""
    root = run_folder(spark, "titles_by_country")
    return replace_table(plan.titles_by_country(_clean(spark, tables_dir)), "titles_by_country", f"{root}/titles_by_country")


def titles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-genre bridge, written as the ``titles_by_genre`` table."""
    root = run_folder(spark, "titles_by_genre")
    return replace_table(plan.titles_by_genre(_clean(spark, tables_dir)), "titles_by_genre", f"{root}/titles_by_genre")


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per country, largest first, written as a CSV report."""
    report = plan.top_countries(plan.titles_by_country(_clean(spark, tables_dir)))
    path = f"{run_folder(spark, 'top_countries')}/top_countries"
    return _report(spark, report, path, TOP_COUNTRIES_SCHEMA, [F.col("total_titles").desc(), "country"], True)


def trend_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added per month, written as a CSV report."""
    report = plan.trend_year_month(_clean(spark, tables_dir))
    path = f"{run_folder(spark, 'trend_year_month')}/trend_year_month"
    return _report(spark, report, path, TREND_SCHEMA, ["year_month"], True)


def trend_year_month_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added per month, accepting padded or lowercase date text."""
    return plan.trend_year_month_lenient(_raw(spark, tables_dir))


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per type, written as a CSV report."""
    report = plan.type_distribution(_clean(spark, tables_dir))
    path = f"{run_folder(spark, 'type_distribution')}/type_distribution"
    return _report(spark, report, path, TYPE_SCHEMA, [F.col("total").desc(), F.col("type").asc_nulls_last()], True)


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per cast member, written as a (multi-part, ordered) CSV report."""
    report = plan.cast_counts(_clean(spark, tables_dir))
    path = f"{run_folder(spark, 'cast_counts')}/cast_counts"
    return _report(spark, report, path, CAST_SCHEMA, [F.col("appearances").desc(), "person"], False)


def cast_counts_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast appearances by peeling each list one name at a time."""
    return plan.cast_counts_recursive(_clean(spark, tables_dir))


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension from the title-country bridge."""
    return plan.dim_country(plan.titles_by_country(_clean(spark, tables_dir)))


def dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre dimension from the title-genre bridge."""
    return plan.dim_genre(plan.titles_by_genre(_clean(spark, tables_dir)))


def catalog_director_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per director entry as listed."""
    return plan.catalog_director_counts(_clean(spark, tables_dir))


def catalog_genre_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles per country and genre."""
    return plan.catalog_genre_by_country(_clean(spark, tables_dir))


def catalog_country_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles added per country and year."""
    return plan.catalog_country_year_trend(_clean(spark, tables_dir))


def catalog_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per age classification."""
    return plan.catalog_rating_distribution(_clean(spark, tables_dir))


def titles_date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose present date text does not parse."""
    return plan.titles_date_parse_failures(_raw(spark, tables_dir))


def catalog_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration figures per type and unit."""
    return plan.catalog_duration_stats(_clean(spark, tables_dir))


def catalog_title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that repeat a cleaned title, type and year under another show id."""
    clean, path = _clean(spark, tables_dir), f"{run_folder(spark, 'catalog_title_duplicates')}/repeated"
    write_parquet(plan.repeated_titles(clean), path)
    return plan.catalog_title_duplicates(clean, spark.read.parquet(path))


def refresh_catalog(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """The whole catalog job from raw titles to tables, exports and reports.

    Writes the clean table first and builds everything else from the written
    table, which cuts the lineage and avoids cleaning twice. Each output
    replaces its previous version under ``root``, so a rerun gives the same
    rows and duplicates nothing. Returns one row per dataset with its row
    count, observed during the write that produced it (no extra pass).
    """
    check_columns(raw, REQUIRED_TITLE_COLUMNS, "titles_raw")
    counts: dict[str, int] = {}

    clean, counts["titles_clean"] = replace_table_counted(plan.titles_clean(raw), "titles_clean", f"{root}/tables/titles_clean")
    log.info("titles_clean: %d rows", counts["titles_clean"])
    by_country, counts["titles_by_country"] = replace_table_counted(
        plan.titles_by_country(clean), "titles_by_country", f"{root}/tables/titles_by_country"
    )
    log.info("titles_by_country: %d rows", counts["titles_by_country"])
    by_genre, counts["titles_by_genre"] = replace_table_counted(
        plan.titles_by_genre(clean), "titles_by_genre", f"{root}/tables/titles_by_genre"
    )
    log.info("titles_by_genre: %d rows", counts["titles_by_genre"])

    export_tables(
        {"titles_clean": clean, "titles_by_country": by_country, "titles_by_genre": by_genre},
        f"{root}/export",
    )

    reports = {
        "top_countries": (plan.top_countries(by_country), True),
        "trend_year_month": (plan.trend_year_month(clean), True),
        "type_distribution": (plan.type_distribution(clean), True),
        "cast_counts": (plan.cast_counts(clean), False),
    }
    for name, (report, single) in reports.items():
        seen = Observation(f"rows_{name}")
        write_csv(report.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/reports/{name}", single_file=single)
        counts[name] = int(seen.get["rows"])
        log.info("%s: %d rows", name, counts[name])

    return spark.createDataFrame(list(counts.items()), "dataset string, rows bigint")


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole catalog job into a fresh run folder."""
    return refresh_catalog(spark, load_table(spark, tables_dir, "titles_raw"), run_folder(spark, "catalog_refresh"))


def write_titles_layout(clean: DataFrame, root: str) -> str:
    """Store cleaned titles for index-free lookups by id, type, date, country and genre.

    Titles are range-clustered and sorted by type, date added and id, so file
    and row group statistics prune lookups. The two bridges are clustered by
    country and by genre for the same reason.
    """
    write_clustered(clean, f"{root}/titles_clean", sort_by=["type", "date_added", "show_id"])
    write_clustered(plan.titles_by_country(clean), f"{root}/titles_by_country", sort_by=["country", "show_id"])
    write_clustered(plan.titles_by_genre(clean), f"{root}/titles_by_genre", sort_by=["genre", "show_id"])
    return f"{root}/titles_clean"


def titles_clean_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned titles written in the clustered layout and read back unchanged."""
    path = write_titles_layout(_clean(spark, tables_dir), run_folder(spark, "titles_clean_clustered"))
    return spark.read.parquet(path).select(*plan.TITLES_CLEAN_COLUMNS)


def cast_partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who works with whom: pairs of cast members with the number of titles they share."""
    return plan.cast_partnerships(_clean(spark, tables_dir))
