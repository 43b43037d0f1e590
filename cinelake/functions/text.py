"""Text normalization and numeric-text parsing as Spark Column expressions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation and works with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with an optional sign, surrounding whitespace allowed.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number (no exponent, no NaN/Infinity), whitespace allowed.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"
# The numeric prefix a lenient text-to-integer cast reads.
LEADING_INT_PATTERN = r"^ *([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Trim spaces (not tabs) and lowercase with Unicode rules."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or space-only text; the text otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def norm_or_default(c: Column | str, default: str) -> Column:
    """Normalized text, with NULL or blank replaced by ``default``."""
    return F.coalesce(F.nullif(norm(c), F.lit("")), F.lit(default))


def is_whole_number(c: Column | str) -> Column:
    """True when the text is an optionally signed whole number."""
    return _col(c).rlike(WHOLE_NUMBER_PATTERN)


def is_decimal_number(c: Column | str) -> Column:
    """True when the text is a finite decimal number (NaN and words are not)."""
    return _col(c).rlike(DECIMAL_NUMBER_PATTERN)


def text_to_int(c: Column | str) -> Column:
    """Whole-number text to int; anything else (or overflow) gives NULL."""
    c = _col(c)
    return F.when(is_whole_number(c), F.trim(c, F.lit(" \t\n\r")).try_cast("int"))


def text_to_double(c: Column | str) -> Column:
    """Finite decimal text to double; NaN, Infinity, words and blanks give NULL."""
    c = _col(c)
    return F.when(is_decimal_number(c), F.trim(c, F.lit(" \t\n\r")).try_cast("double"))


def leading_int(c: Column | str) -> Column:
    """Read the integer prefix of a text, as a lenient SQL text-to-integer cast does.

    ``'90 min'`` gives 90, ``'1h 30'`` gives 1, text without leading digits
    gives 0 and NULL stays NULL.
    """
    c = _col(c)
    digits = F.regexp_extract(c, LEADING_INT_PATTERN, 1)
    return F.when(c.isNotNull(), F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0)))


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split a list text into trimmed, non-empty tokens (repeats kept)."""
    parts = F.split(_col(c), sep)
    return F.filter(F.transform(parts, lambda t: F.trim(t)), lambda t: t != "")


def split_raw(c: Column | str, sep: str = ",") -> Column:
    """Split a list text as stored: tokens keep their spaces, empty ones stay."""
    return F.split(_col(c), sep)
