"""Platform jobs over the input tables: validation, profiling, landing and
registration. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.quality import audit_counts as audit, describe_schema as describe, required_columns_report, validate_input
from cinelake.sources.catalog import INPUT_TABLES, land_raw, load_tables, register_dataset, table_path
from cinelake.sources.files import write_dated_partition, write_parquet
from cinelake.sources.workspace import run_folder

# The columns each job needs from its inputs.
REQUIRED_COLUMNS = {
    "movies_raw": ["id", "genero", "anoLancamento", "numeroVotos", "notaMedia"],
    "titles_raw": ["show_id", "type", "cast", "country", "date_added", "listed_in"],
    "api_raw": ["id", "details", "credits"],
}

LAND_SOURCES = ["movies_raw", "titles_raw", "series_raw"]
LAND_RUN_DATE = "2026-03-05"


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    return audit(load_tables(spark, tables_dir))


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of every input table with position, type text and nullability."""
    return describe(spark, load_tables(spark, tables_dir))


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop on a missing input or column; otherwise report every required column as present."""
    tables = {name: validate_input(spark, table_path(tables_dir, name), cols, name) for name, cols in REQUIRED_COLUMNS.items()}
    return required_columns_report(spark, tables, REQUIRED_COLUMNS)


def land_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw sources under their names and the run date; absent sources are skipped."""
    sources = {name: table_path(tables_dir, name) for name in LAND_SOURCES}
    return land_raw(spark, sources, f"{run_folder(spark, 'land_raw_sources')}/raw", LAND_RUN_DATE)


def register_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each input as a Parquet folder (the API store by load day) and register it by name."""
    root = run_folder(spark, "register_datasets")
    parts = []
    for name, df in load_tables(spark, tables_dir, INPUT_TABLES).items():
        path = f"{root}/{name}"
        partitioned = name == "api_raw"
        if partitioned:
            write_dated_partition(df, path, cluster=True)
        else:
            write_parquet(df, path)
        table = register_dataset(spark, name, path, partitioned=partitioned)
        days = F.count_distinct("dt") if partitioned else F.lit(0)
        parts.append(
            table.agg(F.count(F.lit(1)).alias("rows"), days.alias("partitions")).select(
                F.lit(name).alias("table_name"), "rows", F.col("partitions").cast("int")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------

AUDIT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in INPUT_TABLES
)

LAND_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, DATE '{LAND_RUN_DATE}' AS dt, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in LAND_SOURCES
    if t in INPUT_TABLES
)

REGISTER_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    + ("CAST(count(DISTINCT dt) AS INTEGER)" if t == "api_raw" else "0")
    + f" AS partitions FROM {t}"
    for t in INPUT_TABLES
)

VALIDATE_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"EXISTS (SELECT 1 FROM (DESCRIBE {t}) WHERE lower(column_name) = lower('{c}')) AS present"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)
