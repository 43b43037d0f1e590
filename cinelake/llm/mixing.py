"""Mixing sources to target weights by repeating or thinning out their documents.

Word counts are summed for each source, every source gets a target size, and
target / size is its repetition rate. A document is emitted floor(rate)
times, plus once more with the remaining fraction as probability, decided by
a seeded hash of the document, so reruns agree. As one large document can move
a small source far from its target, one aggregate tries several seeds on each
half of a source, and the pair that comes nearest is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.staging import free_name, if_small, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Hash values are taken modulo this to draw a fraction.
DRAWS = 1 << 40
#: Seeds tried for each half of a source.
SEEDS = 32


def word_count(text) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target size of each source; ``sizes`` has one row per source: source, source_size.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share the total by them. No source gets more than ``most`` times its size:
    what is above goes to the others by weight until none is above. That end
    state gives source i ``min(most * size_i, weight_i * level)`` with one
    common level, found from running sums over sources in the order in which
    they fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("turn", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    )
    filled = Window.orderBy(F.col("fills_at"), F.col("turn")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("fills_at"), F.col("turn")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.lit(float(most)) * F.col("source_size")
    levels = (
        ranked.withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
        # The true level is the one found at the first source that does not fill up; later ones give less.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(Window.partitionBy()))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _sizes(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("version")), "mix-sizes")


def _copies(rate: Column, seeds: Column, doc_id, version) -> Column:
    """How often a document is taken: the whole part of ``rate``, and once more by the draw of its half's seed."""
    drawn = F.pmod(F.xxhash64(F.get(seeds, _half(doc_id, version)), doc_id, version), F.lit(DRAWS)) / F.lit(float(DRAWS))
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def _half(doc_id, version) -> Column:
    return F.pmod(F.xxhash64(doc_id, version), F.lit(2)).cast("int")


def _rates(sized: DataFrame, weights: Sequence[float], most: float, seed: int) -> DataFrame:
    """One row per source: of_source, source_size, target, rate and the seeds of its two halves."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = staged(source_targets(totals, weights, most).withColumnRenamed("source", "of_source").withColumn("rate", rate), "mix-targets")
    taken = [F.col("size") * _copies(F.col("rate"), F.array(F.lit(seed + k), F.lit(seed + k)), F.col("doc_id"), F.col("version")) for k in range(SEEDS)]
    source = ["of_source", "source_size", "target", "rate"]
    tried = sized.join(if_small(rates), F.col("source").eqNullSafe(F.col("of_source"))).groupBy(*source, _half("doc_id", "version").alias("half")).agg(F.array(*[F.sum(t) for t in taken]).alias("taken"))
    none = F.array_repeat(F.lit(0).cast("bigint"), SEEDS)
    halves = tried.groupBy(*source).agg(*[F.coalesce(F.max(F.when(F.col("half") == k, F.col("taken"))), none).alias(f"half{k}") for k in (0, 1)])
    pairs = halves.select(*source, "half1", F.posexplode("half0").alias("first", "a")).select(*source, "first", "a", F.posexplode("half1").alias("second", "b"))
    best = F.min(F.struct(F.abs(F.col("a") + F.col("b") - F.col("target")), F.array(F.col("first") + seed, F.col("second") + seed).alias("seeds")))
    return staged(pairs.groupBy(*source).agg(best.alias("best")).select(*source, "best.seeds"), "mix-rates")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): how often the mix takes it.

    Returns doc_id, source, size (words), source_size, target and copies. A
    document without words has size 0; a source without words has target 0 and
    is not taken. Documents without a source form one source. Rows that repeat
    id and text are drawn alike. ``weights`` must be positive.
    """
    sized = _sizes(docs)
    rates = _rates(sized, weights, most, seed)
    copies = _copies(F.col("rate"), F.col("seeds"), F.col("doc_id"), F.col("version")).alias("copies")
    return sized.join(if_small(rates), F.col("source").eqNullSafe(F.col("of_source"))).select("doc_id", "source", "size", "source_size", "target", copies)


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, repeats included, with the columns of ``docs``.

    The draw is the one of :func:`mix_plan`; only each source's rate is joined.
    """
    rate, of_source, seeds, times = (free_name(docs, x) for x in ("rate", "of_source", "seeds", "times"))
    rates = _rates(_sizes(docs), weights, most, seed).select(F.col("of_source").alias(of_source), F.col("rate").alias(rate), F.col("seeds").alias(seeds))
    copies = _copies(F.col(rate), F.col(seeds), docs["doc_id"], F.xxhash64(docs["text"]))
    return (
        docs.join(if_small(rates), docs["source"].eqNullSafe(F.col(of_source)))
        .withColumn(times, F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*[docs[c] for c in docs.columns])
    )
