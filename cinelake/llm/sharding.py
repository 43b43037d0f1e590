"""Dealing documents into shards of bounded size by extendible hashing.

Every document has a 62-bit key. The directory starts as one shard; a shard
whose documents exceed the byte limit splits on the next bit of the key, and
only such shards split, so small shards keep short prefixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import free_name, staged

KEY_BITS = 62
#: Sizes are summed for prefixes this many bits longer than an even split would need.
SPARE_BITS = 6


def shard_key(text, doc_id) -> Column:
    """31 bits from id and text, then 31 from the row's place in the input, which part rows that are all alike."""
    own = F.shiftrightunsigned(F.xxhash64(doc_id, text), 33)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 33)
    return F.shiftleft(own, 31).bitwiseOR(place)


def directory(keyed: DataFrame, max_bytes: int) -> DataFrame:
    """The shards of ``keyed`` (key, bytes): depth (bits used), prefix, shard_bytes, and the prefixes of ``fine`` bits in each.

    One pass sums bytes by fine prefixes; these few rows are rolled up to
    every shorter prefix, and each fine prefix takes the shortest one that fits.
    Fine prefixes that are too large themselves are summed again on more bits,
    down to single rows. A row larger than the limit has a shard to itself.
    """
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    fine = min(KEY_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    done, above = None, 0
    rest = keyed
    while True:
        sums = staged(rest.groupBy(F.shiftright("key", KEY_BITS - fine).alias("leaf")).agg(F.sum("bytes").alias("bytes")), "shard-sums")
        up = sums.select("leaf", "bytes", F.explode(F.sequence(F.lit(above), F.lit(fine))).alias("depth"))
        up = up.withColumn("prefix", F.expr(f"shiftright(leaf, {fine} - depth)"))
        sizes = up.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.lit(fine) == KEY_BITS) & (F.col("depth") == fine)
        of_leaf = up.select("leaf", "depth", "prefix").join(sizes.where(fits), ["depth", "prefix"])
        best = of_leaf.groupBy("leaf").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
        found = best.select(F.lit(fine).alias("fine"), "leaf", "s.depth", "s.prefix", "s.shard_bytes")
        done = found if done is None else done.unionByName(found)
        large = sums.where(F.col("bytes") > max_bytes)
        if fine == KEY_BITS or large.isEmpty():
            return staged(done, "shard-directory")
        # Whatever lies in a prefix that is still too large splits on, starting one bit below it.
        rest = rest.join(large.select("leaf"), F.shiftright("key", KEY_BITS - fine) == F.col("leaf"), "left_semi")
        above, fine = fine + 1, min(KEY_BITS, fine + 2 * SPARE_BITS)


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its shard.

    Returns doc_id, bytes (UTF-8 length of the text), shard (the key bits that
    lead to it, as text; empty for a single shard) and shard_bytes. No shard is
    above ``max_bytes`` unless it holds a single document that is. NULL texts
    count 0 bytes; rows without an id and repeated rows are dealt like others.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    keyed = staged(docs.select("doc_id", size.alias("bytes"), shard_key(F.col("text"), F.col("doc_id")).alias("key")), "shard-keys")
    return with_shards(keyed, directory(keyed.select("key", "bytes"), max_bytes)).select("doc_id", "bytes", "shard", "shard_bytes")


def with_shards(keyed: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up each row's shard in the directory, by the prefix lengths that the directory uses."""
    lengths = sorted(r[0] for r in shards.select("fine").distinct().collect()) or [KEY_BITS]  # a handful at most
    out = None
    for fine in lengths:
        level = shards.where(F.col("fine") == fine).select("leaf", "depth", "prefix", "shard_bytes")
        hit = keyed.join(level, F.shiftright("key", KEY_BITS - fine) == F.col("leaf"))
        out = hit if out is None else out.unionByName(hit)
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return out.withColumn("shard", name).drop("leaf", "depth", "prefix")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20) -> None:
    """Write ``docs`` (doc_id, text and any more columns) to Parquet, one folder ``<name>=<bits>`` for each shard.

    The folder name starts with ``shard``, with underscores in front where
    ``docs`` has a column of that name. The input should be a stored table,
    as its rows are read twice in the same order.
    """
    name, row = free_name(docs, "shard"), free_name(docs, "row")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    kept = staged(
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(row), size.alias("bytes"), shard_key(F.col("text"), F.col("doc_id")).alias("key")),
        "shard-rows",
    )
    dealt = with_shards(kept, directory(kept.select("key", "bytes"), max_bytes))
    out = dealt.select(*[F.col(row)[c].alias(c) for c in docs.columns], F.concat(F.lit("b"), "shard").alias(name))
    out.repartition(name).write.partitionBy(name).parquet(path)
