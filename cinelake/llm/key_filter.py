"""A filter of fixed size for hashed keys, small enough for every task at any size of the input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** BITS single bits: 8 MiB.
BITS = 26


class KeyFilter:
    """Says of 64-bit hashes whether they may be among the given keys; it never denies one that is.

    Callers check what passes exactly. With many more keys than bits nearly
    everything passes, which costs work but changes no result.
    """

    def __init__(self, keys: DataFrame, column: str):
        slot = F.shiftrightunsigned(column, 64 - BITS).alias("slot")
        word, bit = F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))")
        found = keys.select(slot).groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(1 << (BITS - 6), np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        return (self._words.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
