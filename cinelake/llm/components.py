"""Connected components of a graph by alternating star steps.

Every node is linked to the smallest node it knows of, first for its larger
neighbours, then for its smaller ones, until nothing changes. Each step is a
grouped minimum and a join on stored tables, so hubs are summed in every task
and split in joins, and the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of each linked node: node, root.

    ``links`` has two bigint columns a and b; direction and repeats don't
    matter, and links of a node to itself or to NULL are ignored. Nodes without
    links and roots themselves don't appear.
    """
    hi, lo = F.greatest("a", "b"), F.least("a", "b")
    stars = links.where("a <> b").select(hi.alias("hi"), lo.alias("lo")).distinct()
    before = None
    while True:
        stars = staged(stars, "component-stars")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "component-minima")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = staged(large, "component-links")
        parent = staged(large.groupBy("hi").agg(F.min("lo").alias("m")), "component-parents")
        small = large.join(parent, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = small.union(parent.select("hi", "m")).distinct()
