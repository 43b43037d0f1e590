"""Readers and writers for the file formats the pipelines exchange.

Readers return lazy DataFrames; writers are the only actions. Every writer
replaces its target (Spark's overwrite mode) so that a rerun never
duplicates data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def _strip_cr(c):
    return F.regexp_replace(c, r"\r$", "")


def read_header(spark: SparkSession, path: str) -> str:
    """The first line of a delimited text file (its header)."""
    row = spark.read.text(path).limit(1).collect()
    if not row:
        raise ValueError(f"empty input: {path}")
    return row[0][0].rstrip("\r")


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """A delimited file with a header, every column as text; quotes are ordinary characters."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("inferSchema", False)
        .csv(path)
    )


def read_delimited_tolerant(
    spark: SparkSession, path: str, sep: str = "|", columns: list[str] | None = None
) -> DataFrame:
    """Read a delimited text file, skipping lines with too many fields.

    Lines are split on ``sep`` with quotes treated as ordinary text. A line
    with more fields than the header is dropped; a short line is padded with
    NULL. Empty fields read as NULL. The header line of every file is skipped.
    Text files split freely, so this scales with the input size.
    """
    header = read_header(spark, path)
    names = columns or header.split(sep)
    n = len(names)
    lines = spark.read.text(path).select(_strip_cr(F.col("value")).alias("line"))
    fields = F.split(F.col("line"), "\\" + sep if len(sep) == 1 else sep, -1)
    parsed = lines.where(F.col("line") != F.lit(header)).select(fields.alias("f"))
    return parsed.where(F.size("f") <= n).select(
        *[F.nullif(F.try_element_at("f", F.lit(i + 1)), F.lit("")).alias(name) for i, name in enumerate(names)]
    )


def read_csv_inferred(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Quoted comma-separated text with a header, types inferred over the whole file.

    Quotes are doubled inside fields and quoted fields may span lines. Empty
    text reads as NULL; tokens such as ``NA`` or ``null`` stay text and
    space-only text is kept. Large files are split between tasks.
    """
    from cinelake.sources.records import infer_schema, read_records, split_fields

    records = read_records(spark, path)
    return split_fields(records, schema or infer_schema(records, read_header(spark, path), {}), {})


def read_json(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """JSON records with an explicit schema; ``multiline`` for files holding one JSON array."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_parquet(spark: SparkSession, path: str, dt: str | _dt.date | None = None) -> DataFrame:
    """A Parquet dataset, or one dated snapshot of a ``dt``-partitioned one."""
    df = spark.read.parquet(path)
    if dt is not None:
        df = df.where(F.col("dt") == F.lit(str(dt)).cast("date"))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder (and its parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset, Snappy-compressed."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_parquet_counted(df: DataFrame, path: str) -> int:
    """Replace a Parquet dataset and return the number of rows written.

    The count is collected as an observed metric of the write itself, so no
    second pass over the data (or the written files) is needed.
    """
    from pyspark.sql import Observation

    seen = Observation(f"rows_{abs(hash(path))}")
    write_parquet(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])


def write_dated_partition(
    df: DataFrame, root: str, run_date: str | _dt.date | None = None, cluster: bool = False
) -> None:
    """Write into ``root/dt=YYYY-MM-DD`` partitions, replacing only the days written.

    With ``run_date`` all rows belong to that day, which is replaced even if
    there are none; otherwise the frame's own ``dt`` column decides, and days
    absent from ``df`` keep their data.
    With ``cluster`` (for writes covering many days) rows are first
    range-partitioned on the day and a row hash, so each task writes one or
    two days instead of a file for every day it holds, and a large day is
    still split over several tasks.
    """
    if run_date is not None:
        return write_parquet(df.drop("dt"), f"{root}/dt={run_date}")
    if cluster:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        others = [F.col(f"`{c}`") for c in df.columns if c != "dt"]
        df = df.repartitionByRange(n, F.col("dt"), F.xxhash64(*others))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("dt")
        .parquet(root)
    )


def number_rows(df: DataFrame, col_name: str = "row_no") -> DataFrame:
    """Add a dense 0-based row number without moving all rows into one task.

    Each partition's rows are counted (one small aggregate of at most
    ``numPartitions`` rows), the counts are turned into start offsets, and
    every row adds its offset to its position inside its partition. The
    input must be deterministic, as a file scan is.
    """
    pid = F.spark_partition_id()
    tagged = df.withColumn("_pid", pid).withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start")
    ).fillna(0, subset=["_start"])
    # One row per input partition: a bounded, broadcast-safe side.
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_local")).alias(col_name)
    )


def batch_label(batch_no, width: int = 5):
    """The number padded with zeros to ``width`` digits; longer numbers keep all digits."""
    return F.format_string(f"%0{width}d", batch_no.cast("bigint"))


def write_json_batches(df: DataFrame, root: str, run_date: str | _dt.date, size: int = 100, prefix: str = "romance") -> str:
    """Write records as JSON Lines in batches of at most ``size`` per file.

    Records are numbered globally, so batches 1..ceil(n / size) are all full
    except the last. Each batch is one file under
    ``root/<prefix>_<YYYY_MM_DD>/batch=<zero-padded number>/``. Text is UTF-8 with
    non-ASCII characters unescaped. Returns the run's folder.
    """
    stamp = str(run_date).replace("-", "_")
    out = f"{root}/{prefix}_{stamp}"
    numbered = number_rows(df, "_row")
    batched = numbered.withColumn("batch", batch_label(F.floor(F.col("_row") / size) + 1)).drop("_row")
    (
        batched.repartition("batch")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", False)
        .partitionBy("batch")
        .json(out)
    )
    return out


def read_json_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back the batches of :func:`write_json_batches` with their batch number."""
    df = spark.read.schema(schema).option("multiLine", False).option("basePath", folder).json(f"{folder}/batch=*")
    return df.withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("int"))


#: How reports write NULL, so that empty text stays text. Cleaned text is lower case and never equals it.
NULL_TEXT = "\\N"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as UTF-8 CSV with a header; quotes inside fields are doubled and NULL is ``\\N``.

    ``single_file`` suits reports bounded by a small domain (types, months);
    large reports keep their partitions, which a sorted frame writes in order.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_csv` with its known schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )


def write_clustered(
    df: DataFrame,
    path: str,
    sort_by: list[str],
    files: int | None = None,
) -> None:
    """Write a layout that serves lookups without indexes.

    Rows are range-partitioned on the sort columns, so a frequent value
    spreads over many tasks instead of one, and each file is sorted. Parquet min/max statistics then let scans skip files and row
    groups for equality and range filters on those columns.
    """
    order = [F.col(k).asc_nulls_last() for k in sort_by]
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    write_parquet(df.repartitionByRange(int(n), *order).sortWithinPartitions(*order), path)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
