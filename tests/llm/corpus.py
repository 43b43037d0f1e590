"""Small random documents that tests share. All texts are made up for the tests."""

from __future__ import annotations

import random

ODD = [None, "", "   ", "\n\n", "one", "two words", "!!! ???", "É à　b  c \t d\r\n", "x" * 5000, "a b " * 3000, "tab\there", "\U0001f600 smile"]


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdeéfghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def near_copy(draw: random.Random, text: str, changes: int = 1) -> str:
    out = text.split(" ")
    for _ in range(changes):
        out[draw.randrange(len(out))] = "changed" + str(draw.randrange(1000))
    return " ".join(out)


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def crowded(df):
    """``df`` with more columns, named like ones that operators use inside."""
    from pyspark.sql import functions as F

    names = ["n", "h", "removed", "shard", "rate", "bucket", "cuts", "root", "part", "at", "score", "item_id", "class_id", "key", "bytes"]
    return df.select("*", *[F.lit(k).alias(c) for k, c in enumerate(names)])
