"""Chat formatting: logged snapshots of a growing conversation collapse to the longest one.

Chat logs often store a conversation again after every turn. A rolling hash
of each conversation's first 1, 2, 3, ... turns shows which conversations are
a beginning of a longer one; an anti-join leaves the maximal ones, and only
those are rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.staging import staged


def _turns(logs: DataFrame) -> DataFrame:
    """Turns with NULLs filled and two hashes of what was said; rows without a conversation belong to none."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    return logs.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("second"), text, role).alias("h2"),
    )


def prefix_hashes(logs: DataFrame) -> DataFrame:
    """conv_id, pos (1, 2, ...), last (whether the conversation ends there) and a 128-bit hash of the turns up to pos."""
    said = _turns(logs).select("conv_id", "turn", "h1", "h2").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    placed = said.withColumn("pos", F.row_number().over(order)).withColumn("next", F.lead("h1").over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "pos", F.col("next").isNull().alias("last"),
        F.bit_xor(F.xxhash64("pos", "h1", "h2")).over(rolling).alias("p1"),
        F.bit_xor(F.xxhash64("h2", "pos", "h1")).over(rolling).alias("p2"),
    )


def maximal_conversations(logs: DataFrame) -> DataFrame:
    """conv_id of each conversation that no longer one begins with; of equal ones the smallest id."""
    prefixes = staged(prefix_hashes(logs), "turn-prefixes")
    key = ["pos", "p1", "p2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    passed = prefixes.where("not last").select(*key).distinct()
    return whole.join(passed, key, "left_anti").select("conv_id")


def render_chats(logs: DataFrame, turn_format: str = "<|%s|>\n%s\n") -> DataFrame:
    """One row per maximal conversation of ``logs`` (conv_id, turn, role, text): conv_id, n_turns, text.

    Turns follow in the order of ``turn``, each as ``turn_format`` of role and
    text. A repeated row counts once; turns with the same number follow in a
    fixed order; turns without a number come last. A NULL role is written
    ``unknown``, a NULL text is empty, and rows without conv_id are left out.
    """
    kept = staged(maximal_conversations(logs), "maximal-conversations")
    turns = _turns(logs).join(kept, "conv_id", "left_semi").repartition("conv_id").dropDuplicates(["conv_id", "turn", "h1", "h2"])
    shown = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "h1", "h2", F.format_string(turn_format, "role", "text").alias("shown"))
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(shown)).alias("turns"))
    return said.select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.shown", "").alias("text"))
