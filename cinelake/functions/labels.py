"""Small decoding helpers: gender labels, durations and array access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import leading_int

# Gender codes of the film API mapped to the report labels: 1 is a woman,
# 2 is a man, anything else (NULL included) is "not stated".
GENDER_LABELS = {1: "Mulher", 2: "Homem"}
GENDER_UNKNOWN = "Não informado"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_label(code: Column | str) -> Column:
    """Decode an API gender code to its label."""
    code = _col(code)
    expr = None
    for value, label in GENDER_LABELS.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(F.lit(GENDER_UNKNOWN))


def duration_unit(duration: Column | str) -> Column:
    """'min' when the lowercased text contains 'min', else 'season', else NULL."""
    d = F.lower(_col(duration))
    return F.when(d.contains("min"), F.lit("min")).when(d.contains("season"), F.lit("season"))


def duration_value(duration: Column | str) -> Column:
    """The leading integer of the duration once its unit word is removed.

    Follows a lenient integer cast: ``'1h 30min'`` gives 1 and ``'min'`` gives 0.
    NULL whenever the unit is NULL.
    """
    d = F.lower(_col(duration))
    minutes = leading_int(F.replace(d, F.lit("min"), F.lit("")))
    seasons = leading_int(F.replace(F.replace(d, F.lit("seasons"), F.lit("")), F.lit("season"), F.lit("")))
    return F.when(d.contains("min"), minutes).when(d.contains("season"), seasons).cast("int")


def first_element(arr: Column | str) -> Column:
    """First element of an array; NULL for NULL or empty arrays."""
    return F.try_element_at(_col(arr), F.lit(1))
