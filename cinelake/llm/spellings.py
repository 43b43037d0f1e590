"""Grouping spelling variants: words that one inserted, deleted or replaced character turns into a more frequent word.

Two such words agree in their first or their last half, so words are dealt into
tiles that share a half, and large tiles are split into blocks of which each pair is
compared. Within a tile all pairs are compared at once on padded matrices of
code points: one edit is left where the common beginning and the common end
together reach the longer word's length less one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import if_small, staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words of a block; a tile has at most about two blocks.
BLOCK = 2048
#: Code points that one step compares at a time.
CELLS = 1 << 20

TILES = ["size", "tile", "a", "b"]
NEAR = "word string, near int, form string, form_n bigint"


def letter_runs(docs: DataFrame) -> DataFrame:
    """A row (doc_id, word) for each run of Latin letters in ``docs`` (doc_id, text), with A-Z in lower case."""
    upper, lower = ("".join(chr(k) for k in range(a, a + 26)) for a in (65, 97))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LETTERS), F.lit(0))).alias("word"))


def _tiled(words: DataFrame) -> DataFrame:
    """Each word in every tile in which it can meet a near word: size, tile, blocks a and b, and the word's own block.

    ``size`` is the length of the shorter word of a pair; a word can be the
    shorter one or the longer one. ``head`` says that a tile shares the first half.
    """
    length = F.char_length("word")
    halves = F.array(*[F.struct((length - less).alias("size"), F.lit(head).alias("head")) for less in (0, 1) for head in (True, False)])
    keyed = words.select("word", "n", F.explode(halves).alias("part")).select("word", "n", "part.*")
    half = F.expr("if(head, left(word, size div 2), right(word, size - size div 2))")
    keyed = keyed.withColumn("tile", F.xxhash64("size", "head", half))
    large = keyed.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = keyed.join(if_small(staged(large, "large-tiles"), "2"), "tile", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.hash("word"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("size", "head", "tile", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "word", "n")


def _equal_from_start(codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The number of leading code points that rows i and j share."""
    out = np.empty(len(i), np.int64)
    step = max(1, CELLS // codes.shape[1])
    for k in range(0, len(i), step):
        differ = codes[i[k : k + step]] != codes[j[k : k + step]]
        out[k : k + step] = differ.argmax(axis=1)  # different words differ somewhere before the padding ends
    return out


def _matrix(words: list[str]) -> np.ndarray:
    codes = np.array(words)
    return codes.view(np.uint32).reshape(len(words), -1)


def _compare(tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Near words of each word within whole tiles, most frequent first: their number and the first of them."""
    words = tiles["word"].to_pylist()
    size, head, a, b, block, n = (tiles[c].to_numpy(zero_copy_only=False) for c in ("size", "head", "a", "b", "block", "n"))
    length = np.array([len(w) for w in words])
    new = np.append(True, np.logical_or.reduce([tiles[c].to_numpy()[1:] != tiles[c].to_numpy()[:-1] for c in TILES]))
    end = np.append(np.flatnonzero(new)[1:], len(words))[np.cumsum(new) - 1]
    near, first = np.zeros(len(words), np.int32), np.full(len(words), len(words))
    codes, reverse = _matrix(words), _matrix([w[::-1] for w in words])
    i, distance = np.arange(len(words)), 1
    while len(i := i[i + distance < end[i]]):
        j = i + distance
        longer = np.maximum(length[i], length[j])
        pair = (np.minimum(length[i], length[j]) == size[i]) & ((a[i] == b[i]) | (block[i] != block[j]))
        x, y, longer = i[pair], j[pair], longer[pair]
        start = _equal_from_start(codes, x, y)
        # A pair that shares both halves meets in two tiles and counts in the first one.
        edit = (start + _equal_from_start(reverse, x, y) >= longer - 1) & (head[x] == (start >= size[x] // 2))
        x, y = x[edit], y[edit]
        near[x] += 1
        near[y] += 1
        first[x], first[y] = np.minimum(first[x], y), np.minimum(first[y], x)
        distance += 1
    found = np.flatnonzero(near)
    best = pa.array(first[found])
    return pa.RecordBatch.from_arrays([tiles["word"].take(pa.array(found)), pa.array(near[found]), tiles["word"].take(best), pa.array(n[first[found]])], names=["word", "near", "form", "form_n"])


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted tiles; the last tile of a batch waits for the rows that the next batch may have of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in _same_width(batch):
            last = [part[c][part.num_rows - 1].as_py() for c in TILES]
            begin = part.num_rows - 1
            same = np.logical_and.reduce([part[c].to_numpy() == x for c, x in zip(TILES, last)])
            begin = int(np.flatnonzero(same)[0])
            if begin or (held and [held[-1][c][held[-1].num_rows - 1].as_py() for c in TILES] != last):
                yield _compare(pa.Table.from_batches([*held, part.slice(0, begin)]).combine_chunks().to_batches()[0])
                held = []
            held.append(part.slice(begin))
    if held:
        yield _compare(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _same_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a sorted batch with words of similar length, so that padding stays small."""
    width = np.frexp(batch["size"].to_numpy().astype(float))[1]
    cuts = [0, *(np.flatnonzero(np.diff(width)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following ``forms`` (word, form) leads to from each word: word, root.

    Each round doubles the steps taken. Forms are ever more frequent, so no chain is a circle.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "word-links")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-links")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per different word of ``words`` (word), which has a row for each occurrence.

    Words need ``min_length`` (at least 2) code points and ``least``
    occurrences (n). Two are near if one inserted, deleted or replaced code
    point makes them equal. A word's form is its near word of largest n, the
    first in code-point order of equal ones, if it has ``ratio`` times the word's
    n or more. Returns word, form, root (the last form reached from the word, or
    itself), n, n_near (number of near words) and form_n. NULL is no word.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where((F.char_length("word") >= max(2, min_length)) & (F.col("n") >= least))
    counts = staged(counts, "word-counts")
    tiles = _tiled(counts).repartition(*TILES).sortWithinPartitions(*TILES, F.desc("n"), "word")
    near = staged(tiles.mapInArrow(_near, NEAR), "near-words")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    joined = counts.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    joined = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )
    joined = staged(joined, "word-forms")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
