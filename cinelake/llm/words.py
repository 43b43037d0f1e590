"""Hashed words and word shingles of whole Arrow columns, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of an Arrow task handles at a time; a longer text is handled alone.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``size`` bytes of text.

    After each slice the task returns freed memory to the system, since Spark
    keeps its Python workers for later tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, in order, and each text's number of words.

    Words are runs of non-space characters, lower-cased, without punctuation
    unless they are nothing else. NULL has no words, like an empty text.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary
    if not len(names):
        return np.zeros(0, np.uint64), counts
    bare = pc.replace_substring_regex(names, r"[^\p{L}\p{N}]+", "")
    bare = pc.if_else(pc.equal(bare, ""), names, bare)
    keys = pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False)
    codes = coded.indices.to_numpy()
    blank = pc.index(names, "").as_py()  # what splitting an empty text gives
    if blank >= 0:
        counts[np.repeat(np.arange(len(counts)), counts)[codes == blank]] = 0
        codes = codes[codes != blank]
    return keys[codes], counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words in each text, and each text's number of runs.

    A text of fewer than ``n`` words has one shingle, all its words; an empty one has none.
    """
    ends = np.cumsum(counts)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    at = np.repeat(ends - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(n if len(at) else 0):
        word = np.where(at + k < last, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        out = out * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(out), runs
