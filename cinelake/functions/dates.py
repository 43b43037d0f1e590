"""Date parsing and date-key helpers as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# 'September 25, 2021' or 'Sep 9, 2019': a capitalized month abbreviation,
# optional further letters, spaces, a 1-2 digit day, an optional comma,
# exactly one space and a four-digit year ending the text.
MONTH_NAME_DATE_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")[a-z]* +([0-9]{1,2}),? ([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; empty or invalid text gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_month_name_date(c: Column | str, lenient: bool = False) -> Column:
    """Parse catalog dates such as ``September 25, 2021`` or ``Sep 9, 2019``.

    The text must match the pattern exactly: padded or lowercase text gives
    NULL, as does an impossible day such as 30 February. With ``lenient=True``
    spaces are trimmed first and the text is recased to a capital first letter
    followed by lowercase, so ``' August 4, 2017'`` and ``'march 4, 2018'`` parse.
    """
    c = _col(c)
    if lenient:
        t = F.trim(c)
        c = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    parts = F.regexp_replace(c, MONTH_NAME_DATE_PATTERN, "$1/$2/$3")
    return F.when(c.rlike(MONTH_NAME_DATE_PATTERN), F.try_to_date(parts, "MMM/d/yyyy"))


def date_or_year(date_text: Column | str, year: Column | str) -> Column:
    """The parsed ISO date, else 1 January of ``year``, else NULL."""
    y = _col(year)
    jan_first = F.try_to_date(F.format_string("%04d-01-01", y), "yyyy-MM-dd")
    return F.coalesce(parse_iso_date(date_text), F.when(y.isNotNull(), jan_first))


def date_key(d: Column | str) -> Column:
    """Date to the integer ``yyyyMMdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_of_key(key: Column | str) -> Column:
    """Year of an integer ``yyyyMMdd`` key."""
    return F.floor(_col(key) / 10000).cast("int")


def year_month(d: Column | str) -> Column:
    """The ``YYYY-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
