"""Intermediate tables in the shared folder, and helpers for clashing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sources.workspace import run_folder


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return the stored table.

    Later jobs read the files instead of repeating the work, which also cuts
    the lineage, and joins on the stored table can split hot keys.
    """
    path = run_folder(df.sparkSession, f"llm-{step}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def if_small(df: DataFrame, cells: str = "1", most: int = 2_000_000) -> DataFrame:
    """``df``, marked for broadcast if its rows hold at most ``most`` values; otherwise joins shuffle it.

    ``cells`` is the number of values in a row, as SQL. ``df`` should be a stored table.
    """
    return F.broadcast(df) if (df.agg(F.expr(f"sum({cells})")).first()[0] or 0) <= most else df
