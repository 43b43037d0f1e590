"""Readers for landed text whose records don't end with the line: quoted delimited files and mixed JSON layouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.sources.files import read_header

PIECES = "file string, owner bigint, block bigint, text string, whole boolean"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array, np.ndarray]]:
    """Consecutive lines of one split of a file, with the number of quotes in each."""
    for batch in batches:
        file, block = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                lines = batch["value"].slice(a, b - a)
                yield batch["file"][a].as_py(), int(block[a]), lines, pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)


def _quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes in each split, and whether a line of it has an odd number of them before it."""
    last, upto = None, 0
    for file, block, _, quotes in _runs(batches):
        upto = upto if last == (file, block) else 0
        before = upto + np.cumsum(quotes) - quotes
        last, upto = (file, block), upto + int(quotes.sum())
        yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "quotes": [int(quotes.sum())], "odd": [bool((before % 2).any())]})


def _records(splits: dict[tuple[str, int], tuple[bool, int]]):
    """Records that a split holds whole, and the pieces of those that it shares with others.

    ``splits`` says of each split whether it begins inside a record, and in which split that one begins.
    """

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, held, owner = None, False, None, 0

        def piece(text: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": [split[0]], "owner": [owner], "block": [split[1]], "text": [text], "whole": [False]})

        for file, block, lines, quotes in _runs(batches):
            header = False
            if split != (file, block):
                if held is not None:
                    yield piece(held)
                split, held = (file, block), None
                inside, owner = splits[split]
                header = block == 0
            upto = int(inside) + np.cumsum(quotes)
            begins = np.flatnonzero((upto - quotes) % 2 == 0)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begins, len(lines)), pa.int32()), lines), "\n")
            if inside:  # these lines go on with a record from before
                first = lines.slice(0, int(begins[0]) if len(begins) else len(lines)).to_pylist()
                held = "\n".join(first if held is None else [held, *first])
                if len(begins) or upto[-1] % 2 == 0:
                    if owner != block:
                        yield piece(held)
                    else:
                        texts = pa.concat_arrays([pa.array([held]), texts])
                    held = None
            inside = bool(upto[-1] % 2)
            if inside and len(begins):
                held, owner = texts[len(texts) - 1].as_py(), block
                texts = texts.slice(0, len(texts) - 1)
            texts = texts.slice(1) if header else texts
            n = len(texts)
            yield pa.RecordBatch.from_arrays([pa.array([file] * n, pa.string()), pa.array(np.full(n, block)), pa.array(np.full(n, block)), texts, pa.array(np.ones(n, bool))], names=["file", "owner", "block", "text", "whole"])
        if held is not None:
            yield piece(held)

    return records


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records (text) of delimited files with a header, without it; quoted fields may hold line breaks.

    Quotes inside a quoted field are doubled. Unlike in Spark's own multi-line
    mode, large files are split between tasks: a line begins a record where an
    even number of quotes comes before it in its file. The driver holds one
    number for each split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = lines.mapInArrow(_quotes, "file string, block bigint, quotes bigint, odd boolean").groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max("odd").alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False)))
    begun = inside.withColumn("begun", F.when(~F.col("inside") | F.col("odd"), F.col("block")))
    owners = begun.withColumn("owner", F.when(F.col("inside"), F.last("begun", ignorenulls=True).over(earlier)).otherwise(F.col("block")))
    found_splits = owners.select("file", "block", "inside", "owner", (F.col("inside") != (F.col("quotes") % 2 == 1)).alias("open")).collect()
    splits = {(r.file, r.block): (r.inside, r.owner) for r in found_splits}

    found = lines.mapInArrow(_records(splits), PIECES)
    records = found.where("whole").select("text")
    if any(r.open for r in found_splits):  # a record goes on where its split ends
        shared = found.where("not whole").groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("pieces"))
        records = records.union(shared.select(F.array_join("pieces.text", "\n")))
    return records.where("text <> ''").select(F.regexp_replace("text", "\r$", "").alias("text"))


def split_fields(records: DataFrame, schema: StructType, options: dict[str, str]) -> DataFrame:
    """The fields of each record of :func:`read_records`; empty text reads as NULL."""
    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema))
    # As a generator's output each record is parsed once; a plain struct would be parsed anew for every use of a field.
    parsed = records.select(F.inline(F.array(F.from_csv("text", fields, {"quote": '"', "escape": '"', "multiLine": "true", **options}))))
    return parsed.select(
        *[(F.nullif(F.col(f"c{i}"), F.lit("")) if f.dataType == StringType() else F.col(f"c{i}")).alias(f.name) for i, f in enumerate(schema)]
    )


def infer_schema(records: DataFrame, header: str, options: dict[str, str]) -> StructType:
    """The names that ``header`` gives and the types that Spark infers over all ``records``."""
    spark, options = records.sparkSession, {"quote": '"', "escape": '"', "multiLine": "true", **options}
    names = spark.read.options(header=True, **options).csv(spark.sparkContext.parallelize([header], 1)).columns
    # The first record sets the number of columns; one of empty fields leaves their types open.
    empty = spark.sparkContext.parallelize(["," * (len(names) - 1)], 1)
    types = spark.read.options(inferSchema=True, **options).csv(empty.union(records.rdd.map(lambda r: r.text))).schema
    return StructType([StructField(name, f.dataType) for name, f in zip(names, types or [StructField("", StringType())])])


def read_delimited_quoted(spark: SparkSession, path: str, sep: str = "|", null_text: str = "\\N") -> DataFrame:
    """Delimited text with a header, all columns as text, whose quoted fields may hold separators, quotes and line breaks.

    ``null_text`` and empty fields read as NULL. Large files are split between
    tasks, see :func:`read_records`.
    """
    schema = StructType([StructField(c, StringType()) for c in read_header(spark, path).split(sep)])
    options = {"sep": sep, "nullValue": null_text, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return split_fields(read_records(spark, path), schema, options)


def read_json_any_layout(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records below ``path``, whether a file holds one record per line or one array over several lines.

    Folders named ``column=value`` give that column. A line that starts with a
    bracket shows an array, since records start with a brace. The driver lists
    the files of both kinds, as it does for any read.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.ltrim("value").startswith("[").alias("array"))
    files = lines.groupBy("file").agg(F.max("array").alias("array")).collect()
    out = spark.createDataFrame([], schema)
    for array in (False, True):
        if some := [r.file for r in files if r.array == array]:
            read = spark.read.schema(schema).option("multiLine", array).option("basePath", path).json(some)
            out = out.unionByName(read.select(*schema.fieldNames()))
    return out
