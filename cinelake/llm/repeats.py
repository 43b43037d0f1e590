"""Removing every byte of long strings that already stand earlier in the corpus.

The corpus is parsed into phrases at places that a rolling hash triggers. Each
string of ``size`` bytes belongs to the phrase of its own trigger, the least
hash inside it, so equal strings have equal triggers wherever they stand. The
dictionary holds every different phrase once with the first place at which the
parse has it. That decides most strings: later places of a phrase go as a
whole, and a trigger seen once has nothing to compare. Where one trigger leads
to several phrases, passages begin or end. Only their suffixes are ordered
further, by longer and longer triggers up to ``size`` bytes, when each phrase is
one string. Equal suffixes thus meet in grouped minima that every task
combines first, instead of in one suffix array of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.key_filter import KeyFilter
from cinelake.llm.staging import staged
from cinelake.llm.stretches import cut_out, stored_ranges, stretch_hashes, text_bytes
from cinelake.llm.words import mix, text_slices

#: The triggers' multiplier; phrases have hashes of another kind, so that both together tell strings apart.
STEP = 0x9E3779B97F4A7C15
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))

PHRASES = "trigger bigint, phrase bigint, doc_id bigint, version bigint, at int, n int, again boolean"


def _rolling(data: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive bytes, from hashes of runs of doubled length."""
    single = run = BYTES[data]
    length = 1
    for bit in bin(n)[3:]:
        run = run[: len(run) - length] * np.uint64(pow(STEP, length, 2**64)) + run[length:]
        length *= 2
        if bit == "1":
            run = run[:-1] * np.uint64(STEP) + single[length:]
            length += 1
    return mix(run)


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    done = 1
    while done < n:
        more = min(done, n - done)
        values = np.minimum(values[: len(values) - more], values[more:])
        done += more
    return values


def parse(data: np.ndarray, offsets: np.ndarray, gram: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of all texts: where each begins in ``data``, its number of strings, and hashes of its trigger and bytes.

    A phrase holds neighbouring strings of ``size`` bytes whose least hash of
    ``gram`` bytes stands at the same place; no string is in two phrases.
    """
    if len(data) < size:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    hashes = _rolling(data, gram)
    least = _least(hashes, size - gram + 1)
    inside = np.zeros(len(data) + 1, np.int8)  # strings must end in the text in which they begin
    long = np.diff(offsets) >= size
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - size + 1] -= 1
    inside = np.cumsum(inside[: len(least)], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    begin = np.flatnonzero(new)
    upto = np.append(0, np.cumsum(inside))
    n = np.diff(np.append(upto[begin], upto[-1]))
    return begin, n, mix(least[begin] + np.uint64(1)), stretch_hashes(data, begin, begin + n + size - 1)


def _phrases(gram: int, size: int, known: KeyFilter | None, ranges: bool):
    """Phrases of whole texts, or of their ``ranges`` of strings, whose triggers may be ``known``.

    ``again`` marks those that their own text already has.
    """

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch["text"])
            row, base = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            if ranges:
                ends = pc.list_value_length(batch["ranges"]).to_numpy(zero_copy_only=False).astype(np.int64) // 2
                bounds = batch["ranges"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2)
                row, base = np.repeat(row, ends), bounds[:, 0]
                data, offsets = cut_out(data, offsets[row] + base, offsets[row] + bounds[:, 1] + size - 1)
            begin, n, trigger, phrase = parse(data, offsets, gram, size)
            if known:
                keep = known.may_hold(trigger)
                begin, n, trigger, phrase = begin[keep], n[keep], trigger[keep], phrase[keep]
            text = np.searchsorted(offsets, begin, side="right") - 1
            again = np.ones(len(begin), bool)
            again[np.unique(mix(trigger + row[text].astype(np.uint64)) ^ phrase, return_index=True)[1]] = False
            owner, at = pa.array(row[text]), (base[text] + begin - offsets[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), batch["doc_id"].take(owner), batch["version"].take(owner), pa.array(at), pa.array(n.astype(np.int32)), pa.array(again)],
                names=["trigger", "phrase", "doc_id", "version", "at", "n", "again"],
            )

    return phrases


def _triggers(gram: int, size: int):
    """The triggers alone, each once for a slice of texts, with their number."""

    def triggers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, n = np.unique(parse(*text_bytes(batch["text"]), gram, size)[2].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["trigger", "n"])

    return triggers


def repeated_bytes(docs: DataFrame, size: int = 100, grams: tuple[int, ...] = (32, 84)) -> DataFrame:
    """Bytes of ``docs`` (doc_id, text) to remove: doc_id, version and the array ``ranges``.

    ``ranges`` holds the first byte of a range, the first one after it, and so
    on, counted from 0 in the UTF-8 text. A byte goes if it lies in a string of
    ``size`` bytes that also starts in a document with a smaller id, or earlier
    in the same text. ``version`` is the text's hash: of rows that share an id,
    none removes anything from another. Rows without an id aren't compared.
    ``grams`` are the lengths of the triggers before the last.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text").where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= size)
    )
    counted = rows.mapInArrow(_triggers(grams[0], size), "trigger bigint, n bigint").groupBy("trigger").agg(F.sum("n").alias("n"))
    known, todo, gone = KeyFilter(counted.where("n > 1"), "trigger"), rows, []
    for gram in (*grams, size):
        found = staged(todo.mapInArrow(_phrases(gram, size, known, todo is not rows), PHRASES), f"phrases-{gram}")
        dictionary = staged(found.groupBy("trigger", "phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), f"dictionary-{gram}")
        forks = dictionary.groupBy("trigger").count().where("count > 1").select("trigger", F.lit(True).alias("fork"))
        entries = dictionary.join(forks, "trigger", "left").where("fork or first < last")
        later = (F.col("again") | (F.col("doc_id") > F.coalesce("first", "doc_id"))).alias("later")
        decided = found.join(entries, ["trigger", "phrase"], "left").select("doc_id", "version", "at", "n", "fork", later)
        decided = staged(decided.where("later or fork"), f"strings-{gram}")
        gone.append(decided.where("later").select("doc_id", "version", "at", (F.col("n") + (size - 1)).alias("length")))
        if gram < size:
            split = decided.where("not later").select("doc_id", "version", "at", F.col("n").alias("length"))
            todo, known = rows.join(stored_ranges(split, f"open-{gram}"), ["doc_id", "version"]), None
    return stored_ranges(reduce(DataFrame.unionAll, gone), "repeated-bytes")


def _rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, ranges in zip(batch["text"].cast(pa.binary()), batch["ranges"].to_pylist()):
            whole = text.as_py() or b""
            cuts = [0, *(ranges or []), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.binary())], names=[*batch.schema.names, "kept"])


def dedup_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what stays of the text when repeated strings go.

    Returns doc_id, n_bytes of the text, the removed ``ranges`` (NULL if none)
    and ``kept``, the other bytes joined; a cut may split a character, hence no
    string. NULL and empty texts keep no bytes. See :func:`repeated_bytes`.
    """
    gone = repeated_bytes(docs, size).withColumnsRenamed({"doc_id": "of_doc", "version": "of_version"})
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    joined = rows.join(gone, (F.col("doc_id") == F.col("of_doc")) & (F.col("version") == F.col("of_version")), "left")
    columns = joined.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "ranges")
    return columns.mapInArrow(_rest, "doc_id bigint, text string, n_bytes bigint, ranges array<int>, kept binary").drop("text")
