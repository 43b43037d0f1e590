"""Named tables: loading inputs, views, managed tables and registered folders."""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.files import write_parquet

INPUT_TABLES = ["movies_raw", "titles_raw", "api_raw", "id_lookup", "responses"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name."""
    return {n: load_table(spark, tables_dir, n) for n in (names or INPUT_TABLES)}


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view; views may read other views."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the session's named tables and views."""
    return spark.sql(sql)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop and recreate a named table stored at ``path``; returns a reader of it."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def replace_table_counted(df: DataFrame, name: str, path: str) -> tuple[DataFrame, int]:
    """As :func:`replace_table`, also returning the rows written (observed during the write)."""
    from pyspark.sql import Observation

    spark = df.sparkSession
    seen = Observation(f"rows_{name}")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("path", path).format(
        "parquet"
    ).saveAsTable(name)
    return spark.table(name), int(seen.get["rows"])


def register_dataset(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Make a Parquet folder queryable by name, replacing an earlier entry.

    For a partitioned folder the partitions on storage are discovered and
    added to the catalog.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        try:
            spark.catalog.recoverPartitions(name)
        except AnalysisException as exc:
            if "NOT_A_PARTITIONED_TABLE" not in str(exc) and "not partitioned" not in str(exc):
                raise
    return spark.table(name)


def export_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each named table to ``root/<name>`` as Parquet."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_parquet(df, path)
        paths[name] = path
    return paths


def publish_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write all ``tables`` under ``root``, a new folder, and only then let their names refer to them.

    If a write fails, every name still has its earlier table. A table whose
    columns stay the same moves to its new files in one step; one with other
    columns is dropped and made anew.
    """
    for name, path in export_tables(tables, root).items():
        spark = tables[name].sparkSession
        found = spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary
        if found and spark.table(name).schema.simpleString() == spark.read.parquet(path).schema.simpleString():
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            register_dataset(spark, name, path)


def land_raw(
    spark: SparkSession,
    sources: dict[str, str],
    root: str,
    run_date: str | _dt.date,
) -> DataFrame:
    """Copy each source unchanged to ``root/<source>/<run date>/``.

    Sources whose path does not exist are skipped without error. A rerun of a
    date replaces that date's copy and leaves other dates alone. Returns one
    row per landed source with the number of rows written, read back from the
    landed copy.
    """
    landed = []
    for name, src in sources.items():
        try:
            df = spark.read.parquet(src)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
        dest = f"{root.rstrip('/')}/{name}/{run_date}"
        write_parquet(df, dest)
        landed.append(
            spark.read.parquet(dest).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("source"), F.lit(str(run_date)).cast("date").alias("dt"), "rows"
            )
        )
    if not landed:
        return spark.createDataFrame([], "source string, dt date, rows bigint")
    out = landed[0]
    for other in landed[1:]:
        out = out.unionByName(other)
    return out
