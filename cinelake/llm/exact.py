"""Exact duplicates found by sorting the texts themselves.

Sampled splitters deal the normalised texts into ranges, each range is sorted
on disk as needed, and equal texts then lie next to each other, where every
text is compared in full with the one before it. The order is by the first
bytes, then the digest, then the id: long texts that begin alike are told
apart by 32 bytes instead of a long comparison, and a text with very many
copies spreads over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
#: Characters of each text by which ranges are split and sorted before the digest decides.
HEAD_CHARS = 16

RUNS_SCHEMA = "doc_id bigint, keep_id bigint, group_size bigint, first boolean, edge boolean, text_sha256 string"


def normalised(text):
    """The text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal texts in one sorted range; the first and last are marked, as they may go on in the next range."""
    schema = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("first", pa.bool_()), ("edge", pa.bool_()), ("text_sha256", pa.string())])
    text, digest, ids, edge = None, None, [], True
    out: list[list] = [[] for _ in schema]

    def close_run(edge: bool) -> None:
        n = len(ids)
        for column, values in zip(out, (ids, [ids[0]] * n, [n] * n, [True] + [False] * (n - 1), [edge] * n, [digest] * n)):
            column.extend(values)

    for batch in batches:
        for doc, this, sha in zip(batch["doc_id"].to_pylist(), batch["norm"], batch["sha"].to_pylist()):
            this = this.as_py()
            if ids and this == text:
                ids.append(doc)
                continue
            if ids:
                close_run(edge)
                edge = False
            text, digest, ids = this, sha, [doc]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)
        out = [[] for _ in schema]
    if ids:
        close_run(True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document of its group of equal texts stays.

    Returns doc_id, keep_id (the smallest id of the group), group_size, kept
    and text_sha256 of the normalised text. NULL and empty texts are equal.
    Of rows that repeat both id and text one is kept. A row without an id is
    kept only where no row of its group has one. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("norm"))
    rows = rows.withColumn("sha", F.sha2(F.encode("norm", "UTF-8"), 256))
    order = [F.substring("norm", 1, HEAD_CHARS), F.col("sha"), F.col("doc_id").asc_nulls_last()]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = staged(sorted_rows.mapInArrow(_runs, RUNS_SCHEMA), "text-runs")
    # Only a range's first and last run can go on elsewhere: two groups for each range at most.
    across = (
        runs.where("edge")
        .groupBy("text_sha256")
        .agg(F.min("keep_id").alias("whole_keep"), F.count("*").alias("whole_size"), F.count_if("first").alias("ranges"))
        .where("ranges > 1")
    )
    joined = runs.join(F.broadcast(across), "text_sha256", "left")
    first = F.col("first") & (F.col("whole_keep").isNull() | F.col("doc_id").eqNullSafe(F.col("whole_keep")))
    return joined.select(
        "doc_id",
        F.coalesce("whole_keep", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        first.alias("kept"),
        "text_sha256",
    )
