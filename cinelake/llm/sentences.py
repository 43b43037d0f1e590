"""Removing passages that repeat across documents, by runs of consecutive sentences.

Every run of sentences that has a few words or more is hashed, and the sentences
of a run that occurs earlier go. Long sentences are cut before words that their own
hash picks, so passages that begin or end inside a sentence are found as well:
equal passages are cut at equal places, except next to their ends.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.key_filter import KeyFilter
from cinelake.llm.staging import free_name, staged
from cinelake.llm.stretches import run_hashes, stored_ranges
from cinelake.llm.words import text_slices

#: Scripts without spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_CHARS = "".join(f"{chr(a)}-{chr(b)}" for a, b in UNSPACED)
_MARKS = "".join(chr(c) for a, b in UNSPACED[:4] for c in range(a, b + 1) if unicodedata.category(chr(c))[0] == "M")
#: A word is a run of non-space characters; in those scripts, each character with its marks counts as one.
WORD = re.compile(rf"[^\s{_CHARS}]+|[{_CHARS}][{_MARKS}]*")
_UNSPACED = re.compile(f"[{_CHARS}]")

SENTENCE_ENDS = frozenset(".!?\u2026\u3002\uff01\uff1f")
#: Sentences of more words than this are cut before each word whose hash is the least among so many on both sides, about every seventh word.
LONG, REACH = 15, 3

RUNS = "h bigint, doc_id bigint, version bigint, at int, length int, again boolean"


def split_words(text: str) -> list[str]:
    """All matches of ``WORD``; splitting at white space gives the same, only faster, where all words have spaces."""
    return WORD.findall(text) if _UNSPACED.search(text) else text.split()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts: a hash of each word as it is written, whether it ends a sentence, and each text's number of words."""
    found = [split_words(x or "") for x in texts.to_pylist()]
    flat = [w for words in found for w in words]
    hashes = pd.util.hash_array(np.array(flat, object), categorize=False) if flat else np.zeros(0, np.uint64)
    return hashes, np.array([w[-1] in SENTENCE_ENDS for w in flat], bool), np.array([len(words) for words in found], np.int64)


def sentence_runs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of whole sentences or parts of them: their text, first word in it, number of words, and hash.

    A run goes on from the start of a part to the first end with ``min_words``
    words. The last words of a text are in a run that ends with the text.
    """
    words, ends, counts = _words(texts)
    stop = np.cumsum(counts)
    row, new = np.repeat(np.arange(len(counts)), counts), np.ones(len(words), bool)
    for k in range(1, min(REACH, len(words) - 1) + 1):
        near = row[k:] == row[:-k]
        new[k:] &= (words[k:] <= words[:-k]) | ~near
        new[:-k] &= (words[:-k] <= words[k:]) | ~near
    first = np.append(True, ends[:-1])[: len(words)]
    first[(stop - counts)[counts > 0]] = True
    sentence = np.cumsum(first) - 1
    new = first | new & (np.bincount(sentence, minlength=1)[sentence] > LONG)
    begin = np.flatnonzero(new)
    text = np.searchsorted(stop, begin, side="right")
    long = begin + min_words <= stop[text]
    edges = np.append(begin, len(words))
    begin, text = begin[long], text[long]
    end = edges[np.searchsorted(edges, begin + min_words)]
    last = np.flatnonzero((np.diff(text, append=-1) != 0) & (end < stop[text]))
    begin, text, end = np.append(begin, begin[last]), np.append(text, text[last]), np.append(end, stop[text[last]])
    return text, begin - (stop - counts)[text], end - begin, run_hashes(words, begin, end)


def _hashes(min_words: int):
    """The hashes of all runs, each once for a slice of texts, with their number."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, n = np.unique(sentence_runs(batch["text"], min_words)[3].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["h", "n"])

    return hashes


def _repeated(min_words: int, known: KeyFilter):
    """The runs that may be ``known``; ``again`` marks those that their own text already has."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = sentence_runs(batch["text"], min_words)
            keep = np.flatnonzero(known.may_hold(found[3]))
            keep = keep[np.lexsort((found[1][keep], found[3][keep], found[0][keep]))]
            text, at, n, h = (x[keep] for x in found)
            again = (np.diff(h, prepend=~h[:1]) == 0) & (np.diff(text, prepend=-1) == 0)
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), batch["doc_id"].take(owner), batch["version"].take(owner), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(again)],
                names=["h", "doc_id", "version", "at", "length", "again"],
            )

    return runs


def repeated_words(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Words to remove from ``docs`` (doc_id, text): doc_id, version and the array ``ranges`` of their numbers from 0.

    ``ranges`` holds the first word of a range, the first one after it, and so
    on. Words go if they lie in a run of sentences, or of parts of long ones, with
    ``min_words`` words or more that also occurs in a document with a smaller id
    or earlier in the same text, whatever white space is between the words.
    Where a script has no spaces between words, characters count as words.
    Shorter runs coincide by chance and stay. ``version`` is the text's hash: of
    rows that share an id, none removes anything from another. Rows without an
    id keep all words.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text is not null")
    counted = rows.mapInArrow(_hashes(min_words), "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
    runs = staged(rows.mapInArrow(_repeated(min_words, KeyFilter(counted.where("n > 1"), "h")), RUNS), "sentence-runs")
    shared = runs.groupBy("h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = runs.join(shared, "h", "left").where("again or doc_id > first")
    return stored_ranges(later.select("doc_id", "version", "at", "length"), "repeated-words")


def without_words(text: str, ranges: Iterable[int]) -> str:
    """``text`` without the words in ``ranges`` and the white space after them."""
    begins = [m.start() for m in WORD.finditer(text)]
    at = [0, *begins[1:], len(text)]
    cuts = [0, *(at[k] for k in ranges), len(text)]
    return "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def dedup_passages(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """``docs`` without the words that :func:`repeated_words` names, and how many each lost in ``removed``.

    A document may end up empty but stays; NULL texts stay NULL. ``removed``
    has underscores in front where ``docs`` has such a column.
    """
    of_doc, of_version, gone, removed = (free_name(docs, x) for x in ("of_doc", "of_version", "gone", "removed"))

    @F.pandas_udf("string")
    def rest(text: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([a if a is None or b is None else without_words(a, b) for a, b in zip(text, gone)], dtype=object)

    cuts = repeated_words(docs, min_words).select(F.col("doc_id").alias(of_doc), F.col("version").alias(of_version), F.col("ranges").alias(gone))
    joined = docs.join(cuts, (docs["doc_id"] == F.col(of_doc)) & (F.xxhash64(docs["text"]) == F.col(of_version)), "left")
    columns = [rest("text", gone).alias("text") if c == "text" else docs[c] for c in docs.columns]
    lost = F.aggregate(gone, F.lit(0), lambda total, k: k - total)  # ends less begins
    return joined.select(*columns, F.coalesce(lost, F.lit(0)).alias(removed))
