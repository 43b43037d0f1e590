"""Near-duplicate texts by a chosen-path join on word shingles.

Each run splits the texts into buckets by a few shingles sampled from each
text's own set: similar sets sample the same ones. Buckets that are still
large split again by another sampled shingle, and what is left is compared in
full. One run misses some pairs, so runs repeat until the target recall.

Texts with the same shingle set are joined once, as one class. Inside a
bucket no pair is written out: a task counts each text's links and returns the
text with the smallest text that it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import components
from cinelake.llm.staging import if_small, staged
from cinelake.llm.words import mix, shingle_hashes, text_slices, word_hashes

#: Cells of the text-by-shingle matrix, and shingles, that a task compares at a time.
CELLS, SHINGLES = 1 << 22, 1 << 20
#: Rows of a matrix of pairs that one step works on.
STRIP = 256
#: Bytes of shingle sets that a task collects before it passes them on.
DEALT_BYTES = 8 << 20


@dataclass(frozen=True)
class ChosenPath:
    """How sets are split.

    A set samples ``branches`` of its shingles for each level of a run.
    Buckets of more than ``small`` sets split again, up to ``levels`` times in
    all, unless most of their sets stay together; what is still large is then
    compared in blocks of about ``block`` sets or ``block_shingles`` shingles,
    whichever is less. The number of runs follows from ``recall`` at exactly
    the threshold, for sets of unequal size.
    """

    threshold: float = 0.8
    shingle: int = 5
    recall: float = 0.99
    branches: float = 3.0
    levels: int = 2
    small: int = 100
    block: int = 2000
    block_shingles: int = 4_000_000

    @property
    def runs(self) -> int:
        together = (1 - math.exp(-self.branches * self.threshold)) ** self.levels
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(1 - together)))


def _distinct(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    values, per = shingle_hashes(*word_hashes(texts), n)
    return [np.unique(values[e - k : e]) for k, e in zip(per, np.cumsum(per))]


def _sketches(join: ChosenPath):
    """Per text: a 128-bit digest of its shingle set, and the sampled shingles by level and run."""
    runs, levels = join.runs, join.levels

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = _distinct(batch["text"], join.shingle)
            sizes = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate([np.zeros(0, np.uint64), *sets])
            # A shingle is sampled if its hash, as a fraction of all hashes, is below branches / size.
            bound = np.repeat(np.minimum(join.branches / np.maximum(sizes, 1), 1.0) * 2.0**53, sizes)
            owner = np.repeat(np.arange(len(sets)), sizes)
            columns = {}
            for level in range(levels):
                rows: list[list[list[int]]] = [[[] for _ in range(runs)] for _ in sets]
                for run in range(runs):
                    h = mix(flat ^ mix(np.array([level * 1000 + run + 1], np.uint64)))
                    hit = np.flatnonzero((h >> np.uint64(11)) < bound)
                    for o, v in zip(owner[hit].tolist(), h[hit].view(np.int64).tolist()):
                        rows[o][run].append(v)
                columns[f"level{level}"] = pa.array(rows, pa.list_(pa.list_(pa.int64())))
            digest = [int(s.sum(dtype=np.uint64)) for s in sets], [int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *(pa.array(np.array(d, np.uint64).view(np.int64)) for d in digest), *columns.values()],
                names=["doc_id", "n_shingles", "d1", "d2", *columns],
            )

    return sketch, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, " + ", ".join(f"level{k} array<array<bigint>>" for k in range(levels))


def _buckets(reps: DataFrame, join: ChosenPath) -> DataFrame:
    """Buckets to compare: bucket, doc_id and the number of blocks that the bucket's texts are dealt into."""
    key = ["run", "bucket"]
    first_keys = reps.select("doc_id", "n_shingles", F.posexplode("level0").alias("run", "keys"))
    member = staged(first_keys.select("doc_id", "n_shingles", "run", F.explode("keys").alias("bucket")), "path-buckets-0")
    sizes = _sizes(member, "path-sizes-0")
    leaves = member.join(sizes if join.levels == 1 else sizes.where(F.col("n") <= join.small), key)
    for level in range(1, join.levels):
        large = sizes.where(F.col("n") > join.small)
        if large.isEmpty():
            break
        next_keys = reps.select("doc_id", F.posexplode(f"level{level}").alias("run", "keys"))
        split = member.join(large.select("run", "bucket", F.col("n").alias("of")), key).join(next_keys, ["doc_id", "run"])
        split = staged(split.select("doc_id", "run", "bucket", "of", "n_shingles", F.explode("keys").alias("key")), f"path-split-{level}")
        # Texts that stay together by most of their shingles are alike: splitting would only repeat them in every part.
        parts = split.groupBy("run", "bucket", "of", "key").agg(F.count("*").alias("n"))
        together = F.sum(F.when(F.col("n") * 2 > F.col("of"), F.col("n")).otherwise(0))
        alike = staged(parts.groupBy(*key).agg((together * 2 > F.sum("n")).alias("alike")).where("alike").select(*key), f"path-alike-{level}")
        leaves = leaves.unionByName(member.join(sizes.join(alike, key), key))
        parts = split.join(alike, key, "left_anti").withColumn("size", F.explode(_size_classes(join.threshold)))
        member = staged(parts.select("doc_id", "n_shingles", "run", F.xxhash64("bucket", "key", "size").alias("bucket")), f"path-buckets-{level}")
        sizes = _sizes(member, f"path-sizes-{level}")
        leaves = leaves.unionByName(member.join(sizes if level == join.levels - 1 else sizes.where(F.col("n") <= join.small), key))
    leaves = staged(leaves, "path-leaves")
    # Buckets of different runs often hold the very same texts: one of them is enough.
    once = leaves.groupBy("n", "x", "y").agg(F.min(F.struct("run", "bucket")).alias("b")).select("b.run", "b.bucket")
    kept = leaves.join(staged(once, "path-distinct-leaves"), key, "left_semi")
    full = F.greatest(F.col("n") / join.block, F.col("shingles") / join.block_shingles)
    blocks = F.when(full <= 2, 1).otherwise(F.ceil(full)).cast("int")
    return kept.select("doc_id", F.xxhash64("run", "bucket").alias("bucket"), blocks.alias("blocks"))


def _size_classes(threshold: float):
    """One or two classes of a set's size; similar sets, whose sizes differ by the threshold at most, share one."""
    size_class = lambda size: F.floor(F.log(size) / (-2 * math.log(threshold)) + 1e-9)
    return F.array_distinct(F.array(size_class(F.col("n_shingles")), size_class(F.col("n_shingles") / threshold)))


def _sizes(member: DataFrame, step: str) -> DataFrame:
    """Buckets of two or more texts: their number n, the sum of their set sizes, and two hashes x and y of which they are."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(k), "doc_id")).alias(c) for k, c in enumerate("xy")]
    return staged(member.groupBy("run", "bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), *hashes).where("n > 1"), step)


def _packed(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each hash, in order: two sets of 10,000 shingles agree by chance in one of millions of pairs."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


COMPARED = "task bigint, side int, bucket bigint, doc_id bigint, shingles binary, buckets array<bigint>"


def _deal(join: ChosenPath):
    """One row per text and comparison that it takes part in, with its shingle set."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out: list[list] = [[] for _ in range(6)]
            held = 0
            sets = _distinct(batch["text"], join.shingle)
            for doc, own, places in zip(batch["doc_id"].to_pylist(), sets, batch["places"].to_pylist()):
                packed, all_buckets = _packed(own), sorted(p["bucket"] for p in places)
                for p in places:
                    g = p["blocks"]
                    block = int(mix(np.array([doc], np.int64).view(np.uint64))[0] % np.uint64(g))
                    for other in range(g):
                        a, b = min(block, other), max(block, other)
                        task = hash((p["bucket"], a, b)) & (2**63 - 1)
                        for column, value in zip(out, (task, int(block == b and a != b), p["bucket"], doc, packed, all_buckets)):
                            column.append(value)
                        held += len(packed)
                        if held > DEALT_BYTES or len(out[0]) > 2000:
                            yield _compared_batch(out)
                            out, held = [[] for _ in range(6)], 0
            if out[0]:
                yield _compared_batch(out)

    return deal


def _compared_batch(out: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=[x.split()[0] for x in COMPARED.split(", ")])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted sets share, as a square matrix."""
    m, longest = len(sets), max(sets, key=len)
    total = np.zeros((m, m), np.float32)
    # Values are counted range by range; the longest set says where to cut.
    parts = 1 + sum(map(len, sets)) // SHINGLES
    edges = longest[np.arange(1, parts) * len(longest) // parts]
    cuts = [[0, *np.searchsorted(s, edges).tolist(), len(s)] for s in sets]
    for k in range(parts):
        _add_shared([s[c[k] : c[k + 1]] for s, c in zip(sets, cuts)], total)
    for k in range(0, m, STRIP):
        total[k:, k : k + STRIP] = total[k : k + STRIP, k:].T
    return total


def _add_shared(sets: list[np.ndarray], total: np.ndarray) -> None:
    """Add the number of shared values of each two sets to ``total``, on and above its diagonal."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    keep = count[code] > 1
    owner, column = owner[keep], column[code[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, CELLS // m)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((m, min(width, int(column[-1]) + 1 - start)), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        for k in range(0, m, STRIP):
            total[k : k + STRIP, k:] += table[k : k + STRIP] @ table[k:].T


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which two sets are similar, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    both = shared_counts(sets)
    linked = np.zeros(both.shape, bool)
    for k in range(0, len(sets), STRIP):
        linked[k : k + STRIP] = both[k : k + STRIP] * (1 + threshold) >= threshold * (sizes[k : k + STRIP, None] + sizes) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare(join: ChosenPath):
    """Per text of a comparison with any link: the smallest text it hangs together with, and its new links."""

    def of_task(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        rows = sorted({r["doc_id"]: r for r in rows}.values(), key=lambda r: r["doc_id"])
        linked = _linked([_unpacked(r.pop("shingles")) for r in rows], join.threshold)
        side = np.array([r["side"] for r in rows])
        if side.any():
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            return
        # A pair counts in the first bucket that it shares.
        before = [np.array([b for b in r["buckets"] if b < r["bucket"]], np.int64) for r in rows]
        new = linked & (shared_counts(before) == 0) if any(map(len, before)) else linked
        root = np.arange(len(rows))
        while True:
            least = root.copy()
            for k in range(0, len(rows), 200):
                least[k : k + 200] = np.minimum(root[k : k + 200], np.where(linked[k : k + 200], root, len(rows)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        for k in np.flatnonzero(linked.any(axis=1)):
            yield rows[k]["doc_id"], rows[root[k]]["doc_id"], int(new[k].sum())

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if rows and rows[0]["task"] != r["task"]:
                    out += of_task(rows)
                    rows = []
                rows.append(r)
            yield _linked_batch(out)
        yield _linked_batch(list(of_task(rows)) if rows else [])

    return compare


def _linked_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "root", "links"])


def similar_texts(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of similar texts.

    Returns doc_id, class_id (the smallest doc_id of all texts that similar
    pairs connect), copy_of (the smallest doc_id with the same shingle set) and
    n_links (how many different shingle sets are similar to this one). Texts
    without words and rows without an id are similar to nothing and are their
    own class; rows that repeat an id should repeat its text.
    """
    sketch, schema = _sketches(join)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = staged(rows.mapInArrow(sketch, schema), "shingle-sketches")
    with_words = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = staged(with_words.groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("copy_of")), "shingle-classes")
    reps = with_words.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    reps = staged(reps, "shingle-representatives")

    places = _buckets(reps, join).groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "blocks")).alias("places"))
    texts = rows.join(if_small(staged(places, "path-places"), "1 + 2 * size(places)"), "doc_id")
    tasks = texts.mapInArrow(_deal(join), COMPARED).repartition("task").sortWithinPartitions("task")
    found = staged(tasks.mapInArrow(_compare(join), "doc_id bigint, root bigint, links bigint"), "similar-links")

    roots = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    classes = (
        copies.join(roots.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .join(links.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
        .select("n_shingles", "d1", "d2", "copy_of", F.coalesce("root", "copy_of").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    all_rows = sketches.select("doc_id", "n_shingles", "d1", "d2")
    named = all_rows.join(staged(classes, "similar-classes"), ["n_shingles", "d1", "d2"], "left")
    known = F.col("doc_id").isNotNull()
    return named.select(
        "doc_id",
        F.when(known, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(known, F.coalesce("copy_of", "doc_id")).alias("copy_of"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def first_of_similar(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """The rows of ``docs`` without those whose group of similar texts has a smaller doc_id; all columns stay."""
    groups = similar_texts(docs, join)
    later = staged(groups.where("class_id < doc_id").select("doc_id").distinct(), "similar-later")
    return docs.join(if_small(later), "doc_id", "left_anti").select(*docs.columns)
