"""Stretches of bytes in the texts of an Arrow column: their hashes and copies, without a Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import staged
from cinelake.llm.words import mix, text_slices

STEP = 0xD6E8FEB86659FD93
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset of each text and of the end; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit ``values``, from running sums over all of them."""
    powers, back = (np.cumprod(np.append(np.uint64(1), np.full(len(values), np.uint64(x)))) for x in (STEP, pow(STEP, -1, 2**64)))
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:-1]))
    return mix((sums[end] - sums[begin]) * back[begin])


def stretch_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch of the bytes ``data``."""
    return run_hashes(BYTES[data], begin, end)


def cut_out(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``data`` one after the other, and the offset of each and of the end."""
    length = end - begin
    offsets = np.append(0, np.cumsum(length))
    return data[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])], offsets


def strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as text."""
    cut, offsets = cut_out(data, begin, end)
    return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(cut)]).cast(pa.string())


def gathered(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``size`` bytes of ``column``, so that more of them repeat."""
    held: list[pa.RecordBatch] = []
    for batch in text_slices(batches, column, size):
        held.append(batch)
        if sum(b[column].nbytes for b in held) >= size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's spans (at, length) joined where they touch: begin, end, begin, end and so on."""
    for batch in batches:
        out = []
        for spans in batch["spans"]:
            begin, length = (spans.values.field(k).to_numpy().astype(np.int64) for k in ("at", "length"))
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate((begin + length)[order])
            first = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
            out.append(np.column_stack([begin[first], end[np.append(first[1:], len(begin)) - 1]]).ravel())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(out, pa.list_(pa.int32()))], names=["doc_id", "version", "ranges"])


def stored_ranges(spans: DataFrame, step: str) -> DataFrame:
    """The ``spans`` (doc_id, version, at, length) of each text as the stored array ``ranges``."""
    lists = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "length")).alias("spans"))
    return staged(lists.mapInArrow(_merged, "doc_id bigint, version bigint, ranges array<int>"), step)
