"""Row generators, deduplication and unions.

Deduplication by key is written as a grouped ``min`` over an ordering struct
rather than a ``row_number`` window: the aggregate combines on the map side,
so a key holding a third of all rows is reduced inside every task before
the shuffle instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import split_tokens
from cinelake.operators.cleaning import q


def explode_values(df: DataFrame, keys: Sequence[str], col: str | Column, alias: str) -> DataFrame:
    """One row per array element; NULL and empty arrays give no rows, NULL elements stay."""
    c = q(col) if isinstance(col, str) else col
    return df.select(*[q(k) for k in keys], F.explode(c).alias(alias))


def explode_structs(df: DataFrame, keys: Sequence[str], col: str, fields: Mapping[str, str]) -> DataFrame:
    """One row per struct of an array column, with chosen fields as columns.

    ``fields`` maps output names to struct field names. Zipping the field
    arrays lets the Parquet scan read only those nested fields.
    """
    zipped = F.arrays_zip(*[F.col(f"{col}.{src}").alias(out) for out, src in fields.items()])
    return df.select(*[q(k) for k in keys], F.inline(zipped))


def split_to_rows(df: DataFrame, keys: Sequence[str], col: str, alias: str, sep: str = ",") -> DataFrame:
    """Split a list text, trim tokens, drop empty ones and keep repeats; one row per token."""
    return df.select(*[q(k) for k in keys], F.explode(split_tokens(q(col), sep)).alias(alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, nested columns included."""
    return df.dropDuplicates()


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(q(col)).where(q(col).isNotNull()).distinct()


def _order_struct(order_by: Sequence[Column | str], descending: bool) -> list[Column]:
    # For each ordering column emit (is_null, value): non-NULL values sort
    # before NULL under min(); under max() the flag is inverted so NULLs stay
    # lowest, matching "NULLs last" in both directions.
    parts = []
    for i, c in enumerate(order_by):
        c = q(c) if isinstance(c, str) else c
        flag = c.isNotNull() if descending else c.isNull()
        parts.append(flag.alias(f"_f{i}"))
        parts.append(c.alias(f"_v{i}"))
    return parts


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    descending: bool = False,
) -> DataFrame:
    """Keep one row per key: the row whose ``order_by`` tuple is smallest (or largest).

    Ascending order puts NULLs last; with ``descending=True`` the greatest
    tuple wins and NULLs count lowest. Remaining ties go to the smallest
    (largest) full row, so the survivor is deterministic. NULL keys form one
    group, as in SQL grouping.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*_order_struct(order_by, descending), F.struct(*[q(c) for c in payload]).alias("_row"))
    agg = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*[q(k) for k in keys]).agg(agg.alias("_best"))
    return out.select(*[q(k) for k in keys], *[F.col(f"_best._row.`{c}`").alias(c) for c in payload]).select(*[q(c) for c in df.columns])


def union_by_name(frames: Iterable[DataFrame], types: Mapping[str, str] | None = None) -> DataFrame:
    """Stack frames by column name, filling absent columns with NULL and keeping duplicates.

    ``types`` casts named columns on every frame first, so that, for example,
    a bigint id and a text id both become text before the union resolves them.
    """
    frames = list(frames)
    if types:
        frames = [f.withColumns({c: q(c).cast(t) for c, t in types.items() if c in f.columns}) for f in frames]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    return left.union(right)


def lateral_unnest(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Pair each row with each element of its own array (no shuffle)."""
    return df.select("*", F.explode(q(col)).alias(alias))
