"""Projection, cleaning and filtering operators.

Each operator is a ``DataFrame -> DataFrame`` function meant for
``DataFrame.transform``. They emit one projection or one filter each, which
Catalyst collapses and pushes toward the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import is_whole_number, norm, norm_or_default, text_to_double, text_to_int

SENTINEL_MISSING = "\\N"


def q(name: str) -> Column:
    """A column reference that tolerates dots and odd characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and alias columns: ``{output_name: source column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def nullify_sentinels(df: DataFrame, tokens: Iterable[str] = (SENTINEL_MISSING,), columns: Iterable[str] | None = None) -> DataFrame:
    """Turn text cells exactly equal to a token into NULL (a padded token stays)."""
    tokens = list(tokens)
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(
        *[(F.when(~q(c).isin(tokens), q(c)).alias(c) if c in targets else q(c)) for c in df.columns]
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.dropna(how="all")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert number text to ``int``/``bigint``/``double``; invalid text becomes NULL."""

    def convert(c: str, t: str) -> Column:
        if t in ("int", "integer"):
            return text_to_int(q(c))
        if t in ("bigint", "long"):
            return F.when(is_whole_number(q(c)), F.trim(q(c), F.lit(" \t\n\r")).try_cast("bigint"))
        if t == "double":
            return text_to_double(q(c))
        return q(c).try_cast(t)

    return df.withColumns({c: convert(c, t) for c, t in types.items()})


def normalize_text(df: DataFrame, lower_cols: Iterable[str] = (), trim_cols: Iterable[str] = ()) -> DataFrame:
    """Trim and lowercase some columns; only trim others. One projection."""
    changes: dict[str, Column] = {c: norm(q(c)) for c in lower_cols}
    changes.update({c: F.trim(q(c)) for c in trim_cols})
    return df.withColumns(changes)


def fill_blank(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Normalize text and replace NULL or blank cells with a default per column."""
    return df.withColumns({c: norm_or_default(q(c), d) for c, d in defaults.items()})


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-insensitive substring match; NULL never matches."""
    return df.where(F.lower(q(col)).contains(text.lower()))


def filter_range(df: DataFrame, col: str | Column, lo, hi) -> DataFrame:
    """Keep rows whose value lies in ``[lo, hi]``."""
    c = q(col) if isinstance(col, str) else col
    return df.where(c.between(lo, hi))


def filter_thresholds(df: DataFrame, above: Mapping[str, float] | None = None, at_least: Mapping[str, float] | None = None) -> DataFrame:
    """AND of strict lower bounds (``above``) and inclusive ones (``at_least``)."""
    cond = F.lit(True)
    for c, v in (above or {}).items():
        cond = cond & (q(c) > v)
    for c, v in (at_least or {}).items():
        cond = cond & (q(c) >= v)
    return df.where(cond)


def drop_error_records(df: DataFrame, field: str = "details.erro") -> DataFrame:
    """Keep rows whose error field is NULL or empty."""
    return df.where(F.coalesce(F.col(field), F.lit("")) == "")


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Require non-NULL values; nested fields such as ``details.id`` are allowed."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop NULL, empty and space-only text."""
    return df.where(F.trim(q(col)) != "")


def filter_equals(df: DataFrame, col: str, value: str, ignore_case: bool = False) -> DataFrame:
    """Equality filter, optionally case-insensitive."""
    c = F.col(col)
    return df.where(F.lower(c) == value.lower()) if ignore_case else df.where(c == value)
