"""Phrases whose words stand together more often than by chance.

Texts are parsed into chunks that begin at words which their own hash
triggers, so repeated passages give equal chunks wherever they stand. Each
chunk goes on for a few words into the next one, so that every phrase lies
whole in the chunk in which it starts, and is counted there alone. All later
passes count inside the dictionary of different chunks, weighted by how often
the parse has them. Longer phrases are only counted where the shorter ones
inside them are frequent. Phrases are counted by 64-bit hashes, and the text of
each frequent one is then read from one chunk that has it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.key_filter import KeyFilter
from cinelake.llm.staging import if_small, staged
from cinelake.llm.stretches import gathered, stretch_hashes, strings, text_bytes
from cinelake.llm.words import mix, text_slices

LONGEST = 5
#: One word in so many begins a chunk.
TRIGGER = np.uint64(32)
#: Bytes of chunks that are counted at a time.
COUNT_BYTES = 8 << 20

STEP = np.uint64(0x9E3779B97F4A7C15)
#: What each byte is: 0 part of a word, 1 white space in a piece, 2 the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[[*b" \t"]] = 1
KIND[[*b".,;:!?\n\v\f\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNKS = "lang string, chunk string, own int"


class Words:
    """All words of an Arrow column of text: where they begin and end in ``data``, their text and their piece."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
        self.data = LOWER[data]
        kind = KIND[data]
        word = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(offsets, self.begin, side="right") - 1
        self.piece = np.cumsum(kind == 2)[self.begin] if len(data) else self.begin
        self.hashes = stretch_hashes(self.data, self.begin, self.end)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each text, with the number of words that the next chunk doesn't have too."""
    for batch in text_slices(batches):
        words = Words(batch["text"])
        first = np.flatnonzero((words.hashes % TRIGGER == 0) | (np.diff(words.text, prepend=-1) != 0))
        after = np.append(first[1:], len(words.begin))[: len(first)]
        piece_end = np.searchsorted(words.piece, words.piece[after - 1], side="right")
        last = np.minimum(after + LONGEST - 1, np.maximum(piece_end, after)) - 1
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(words.text[first])), strings(words.data, words.begin[first], words.end[last]), pa.array((after - first).astype(np.int32))],
            names=["lang", "chunk", "own"],
        )


class Phrases:
    """Words of a part of the dictionary, with the phrases that start at each of them."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch["chunk"])
        self.lang = batch["lang"].dictionary_encode()
        names = pd.util.hash_array(self.lang.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        self.seed = names[self.lang.indices.to_numpy()][words.text] if len(names) else words.hashes
        order = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
        self.own = order < batch["own"].to_numpy()[words.text]
        self.weight = batch["n"].to_numpy()[words.text]

    def hashes(self, n: int) -> np.ndarray:
        """A hash of language and phrase for every ``n`` consecutive words, whether or not a piece ends between them."""
        size = max(0, len(self.own) - n + 1)
        out = self.seed[:size].copy()
        for k in range(n):
            out = out * STEP + self.words.hashes[k : k + size]
        return mix(out)

    def starts(self, n: int) -> np.ndarray:
        """Of every ``n`` consecutive words: do they lie in one piece, and does their count belong to this chunk?"""
        size = max(0, len(self.own) - n + 1)
        return self.own[:size] & (self.words.piece[:size] == self.words.piece[n - 1 :][:size])

    def frequent(self, n: int, part: int, known: KeyFilter) -> np.ndarray:
        """Where phrases of ``n`` words start whose phrases of ``part`` words all may be ``known``."""
        may, found = known.may_hold(self.hashes(part)), self.starts(n)
        for k in range(n - part + 1):
            found &= may[k : k + len(found)]
        return np.flatnonzero(found)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different key, where it comes first, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[new]], order[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def _counts(sizes: tuple[int, ...], part: int, known: KeyFilter | None):
    """Weighted counts of hashed phrases of the given ``sizes``, and a chunk that has each."""

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "chunk", COUNT_BYTES):
            phrases, chunk = Phrases(batch), batch["id"].to_numpy()
            for n in sizes:
                at = phrases.frequent(n, part, known) if known else np.flatnonzero(phrases.starts(n))
                keys, first, total = _summed(phrases.hashes(n)[at], phrases.weight[at])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total), pa.array(chunk[phrases.words.text[at[first]]])], names=["h", "n", "id"])

    return counts


def _spelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the phrases ``found`` (h, n) in each chunk."""
    for batch in text_slices(batches, "chunk"):
        phrases = Phrases(batch)
        words, found = phrases.words, batch["found"].flatten()
        owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), pc.list_value_length(batch["found"]).to_numpy())
        wanted = mix(found.field("h").to_numpy().view(np.uint64) + owner)
        order = np.argsort(wanted)
        for n in range(1, LONGEST + 1):
            at = np.flatnonzero(phrases.starts(n))
            keys, first = np.unique(mix(phrases.hashes(n)[at] + words.text[at].astype(np.uint64)), return_index=True)
            place = np.minimum(np.searchsorted(wanted, keys, sorter=order), len(order) - 1)
            hit = wanted[order[place]] == keys
            at, row = at[first[hit]], order[place[hit]]
            text = pc.replace_substring_regex(strings(words.data, words.begin[at], words.end[at + n - 1]), "[ \t]+", " ")
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(words.text[at])), text, pa.array(np.full(len(at), n, np.int32)), found.field("n").take(pa.array(row))], names=["lang", "phrase", "words", "n"]
            )


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Stored counts of the phrases of ``docs`` (lang, text): lang, phrase, words, n; and the number of words of each lang.

    Texts are split at ``.,;:!?`` and line ends into pieces and these at spaces
    and tabs into words, with A-Z in lower case. A phrase is up to five words
    of one piece, joined by spaces, that occur together at least ``least`` times
    in their language, overlaps included. NULL in ``lang`` is ``und``; NULL texts
    have no words.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = rows.mapInArrow(_chunks, CHUNKS).groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))
    chunks = staged(chunks.withColumn("id", F.monotonically_increasing_id()), "chunks")

    def frequent(*args) -> DataFrame:
        counts = chunks.mapInArrow(_counts(*args), "h bigint, n bigint, id bigint").groupBy("h").agg(F.sum("n").alias("n"), F.min("id").alias("id"))
        return staged(counts.where(F.col("n") >= least), "frequent-phrases")

    pairs = frequent((1, 2), 1, None)
    triples = frequent((3,), 2, KeyFilter(pairs, "h"))
    longer = frequent((4, 5), 3, KeyFilter(triples, "h"))
    found = pairs.union(triples).union(longer).groupBy("id").agg(F.collect_list(F.struct("h", "n")).alias("found"))
    spelled = chunks.join(found, "id").mapInArrow(_spelled, "lang string, phrase string, words int, n bigint")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("all"))
    return staged(spelled, "phrase-counts"), staged(totals, "word-totals")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The best ``most`` phrases of each language in ``docs`` (lang, text), by how much more often than by chance they occur.

    Cut in two, a phrase with count a and parts with counts l and r among n
    words scores ``floor(1000 * a * n / (l * r))``; the cut with the lowest score
    counts, the first of equal ones. A phrase that never occurs outside a longer
    one goes. Returns lang, rank, phrase, a, l, r, n and score, by score, then a,
    then phrase. See :func:`phrase_counts` for words and missing values.
    """
    counts, totals = phrase_counts(docs, least)
    phrases = counts.where("words > 1")
    longer = counts.where("words > 2").select(
        "lang",
        F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"),
        "n",
    )
    whole = phrases.join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(if_small(totals, "2"), "lang")
    # Products may need more than 64 bits.
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in ("n", "l", "r", "all"))
    scored = scored.withColumn("whole", a * n * F.lit(1000).cast("decimal(4,0)")).withColumn("parts", l * r)
    score = F.expr("cast((whole - whole % parts) / parts as bigint)")
    best = scored.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("all").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "n", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
