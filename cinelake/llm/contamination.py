"""Finding benchmark items inside documents, also when slightly changed.

An item is compared with every window of its own length, by the weighted
Jaccard similarity of word shingles. A window that is similar enough shares
most shingles with the item, so it holds one of any few of them: only documents
that hold one of an item's rarest shingles are compared with it. Documents are
read once to find these, whatever the size of the benchmark, and those that
hold any are read again to be compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.key_filter import KeyFilter
from cinelake.llm.staging import if_small, staged
from cinelake.llm.words import shingle_hashes, text_slices, word_hashes

#: Items that one row of a document brings along at most; further ones come with further rows.
ITEMS_PER_ROW = 1000

ITEMS = "item bigint, item_id bigint, n_words int, run int, shingles array<bigint>"
HITS = "doc_id bigint, item_id bigint, similarity double, start int, n_words int"


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: each shingle weighs as often as it occurs."""
    both = (a & b).total()
    return both / (a.total() + b.total() - both)


def _least_shared(shingles: int, least: float) -> int:
    """How many of an item's shingles a window shares at least if it is similar enough."""
    return max(1, math.ceil(least * shingles - 1e-9))


def _best_place(own: np.ndarray, values: np.ndarray, least: float) -> tuple[float, int]:
    """The greatest similarity of an item's shingles to a window of as many, and the first place that has it.

    A text with fewer shingles is one window.
    """
    size = min(len(own), len(values))
    upto = np.append(0, np.cumsum(np.isin(values, own)))
    places = np.flatnonzero(upto[size:] - upto[:-size] >= _least_shared(len(own), least))
    item = Counter(own.tolist())
    best = max(((similarity(item, Counter(values[p : p + size].tolist())), -p) for p in places.tolist()), default=(0.0, 0))
    return best[0], -best[1]


def _runs(texts: pa.Array, lengths: Iterable[int]) -> tuple[np.ndarray, dict[int, list[np.ndarray]]]:
    """The number of words of each text, and by length the hashes of its runs of so many words."""
    words, counts = word_hashes(texts)
    hashed = {n: shingle_hashes(words, counts, n) for n in lengths}
    return counts, {n: np.split(values, np.cumsum(per)[:-1]) for n, (values, per) in hashed.items()}


def _items(benchmark: DataFrame, shingle: int) -> DataFrame:
    """One stored row per item with its shingles; an item of fewer than ``shingle`` words is one run of all its words."""

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, hashed = _runs(batch["text"], range(1, shingle + 1))
            own = np.minimum(counts, shingle)
            sets = [hashed[n][k].view(np.int64) if n else [] for k, n in enumerate(own.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["item"], batch["item_id"], pa.array(counts, pa.int32()), pa.array(own, pa.int32()), pa.array(sets, pa.list_(pa.int64()))],
                names=["item", "item_id", "n_words", "run", "shingles"],
            )

    rows = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("bigint").alias("item_id"), "text")
    return staged(rows.where("item_id is not null").mapInArrow(shingles, ITEMS).where("n_words > 0"), "benchmark-items")


def _rarest(items: DataFrame, least: float) -> DataFrame:
    """The shingles (key) of each item that are rarest in the benchmark: without any of them, too few are left to share."""
    each = items.select("item", F.explode("shingles").alias("key"))
    common = staged(each.groupBy("key").agg(F.count("*").alias("often")).where("often > 1"), "benchmark-common")
    ranked = each.join(if_small(common, "2"), "key", "left").groupBy("item").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(1)), "key"))).alias("own"))
    shared = F.greatest(F.lit(1), F.ceil(F.size("own") * F.lit(least) - 1e-9)).cast("int")
    rare = F.slice("own", F.lit(1), F.size("own") - shared + 1)
    return staged(ranked.select("item", F.explode(F.array_distinct(rare["key"])).alias("key")), "benchmark-rarest")


def _candidates(rows: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """For each text, by its hash, the items of which it has a rarest shingle."""
    rare = _rarest(items, least)
    known = KeyFilter(rare, "key")
    lengths = [r.run for r in items.select("run").distinct().collect()]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = word_hashes(batch["text"])
            names = batch["text_key"].to_numpy()
            for n in lengths:
                values, per = shingle_hashes(words, counts, n)
                hit = np.flatnonzero(known.may_hold(values))
                owner = names[np.searchsorted(np.cumsum(per), hit, side="right")]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(values[hit].view(np.int64))], names=["text_key", "key"])

    held = staged(rows.select("text_key", "text").mapInArrow(search, "text_key bigint, key bigint"), "benchmark-keys")
    pairs = held.join(if_small(rare, "2"), "key").select("text_key", "item").distinct()
    full = staged(pairs, "benchmark-pairs").join(if_small(items, "4 + size(shingles)"), "item")
    entry = F.struct("item_id", "n_words", "run", "shingles")
    return staged(full.groupBy("text_key", F.expr(f"item DIV {ITEMS_PER_ROW}")).agg(F.collect_list(entry).alias("items")).select("text_key", "items"), "benchmark-candidates")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, shingle: int = 5) -> DataFrame:
    """Benchmark items (item_id, text) in ``docs`` (doc_id, text), one row per document and item.

    Returns doc_id, item_id, similarity (``least`` or more), and where the
    most similar window starts and how long it is, in words. A document
    shorter than an item is one window. Case and punctuation don't count. An
    item of fewer than ``shingle`` words is found where all its words stand in
    a row. NULL and empty texts match nothing. Rows that repeat an id each give
    their own rows, without an id too.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    candidates = _candidates(rows, _items(benchmark, shingle), least)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hits = []
            for k, doc in enumerate(batch["doc_id"].to_pylist()):
                items = batch["items"][k].as_py()
                counts, hashed = _runs(batch["text"].slice(k, 1), {i["run"] for i in items})
                for item in items:
                    found, start = _best_place(np.array(item["shingles"], np.int64).view(np.uint64), hashed[item["run"]][0], least)
                    if found >= least:
                        hits.append((doc, item["item_id"], found, start, min(item["n_words"], int(counts[0]))))
            columns = zip(*hits) if hits else ([],) * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "item_id", "similarity", "start", "n_words"])

    size = "aggregate(items, 0L, (n, i) -> n + 3 + size(i.shingles))"
    return rows.join(if_small(candidates, size), "text_key").select("doc_id", "text", "items").mapInArrow(compare, HITS)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` in whose document no benchmark item was found; all columns and rows without an id stay."""
    hit = staged(find_benchmark(docs, benchmark, least, shingle).select("doc_id").distinct(), "benchmark-hits")
    return docs.join(if_small(hit), "doc_id", "left_anti").select(*docs.columns)
