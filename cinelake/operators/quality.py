"""Input validation and profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType


class InputError(ValueError):
    """An input table or a column a job needs is missing."""


def check_columns(df: DataFrame, required: Sequence[str], table: str = "input") -> DataFrame:
    """Raise :class:`InputError` naming the first missing column (case ignored)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise InputError(f"{table}: missing required column(s): {', '.join(missing)}")
    return df


def validate_input(spark: SparkSession, path: str, required: Sequence[str], table: str | None = None) -> DataFrame:
    """Open a Parquet input, stopping with an error when it or a required column is missing."""
    from cinelake.sources.files import try_read_parquet

    df = try_read_parquet(spark, path)
    if df is None:
        raise InputError(f"missing input: {table or path}")
    return check_columns(df, required, table or path)


REQUIRED_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("present", BooleanType(), False),
    ]
)


def required_columns_report(spark: SparkSession, tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per required (table, column) telling whether the table carries it."""
    rows = []
    for table, cols in required.items():
        present = {c.lower() for c in tables[table].columns}
        rows.extend((table, c, c.lower() in present) for c in cols)
    return spark.createDataFrame(rows, REQUIRED_SCHEMA)


def audit_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, as one union of one-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCHEMA_REPORT = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def describe_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column position, name, type text and nullability of each table (metadata only)."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT)
