"""Column-level helpers built from Spark's own functions."""

from cinelake.functions.dates import (
    date_key,
    date_or_year,
    parse_iso_date,
    parse_month_name_date,
    year_month,
    year_of_key,
)
from cinelake.functions.labels import duration_unit, duration_value, first_element, gender_label
from cinelake.functions.text import (
    blank_to_null,
    is_decimal_number,
    is_whole_number,
    leading_int,
    norm,
    norm_or_default,
    split_raw,
    split_tokens,
    text_to_double,
    text_to_int,
)

__all__ = [
    "blank_to_null",
    "date_key",
    "date_or_year",
    "duration_unit",
    "duration_value",
    "first_element",
    "gender_label",
    "is_decimal_number",
    "is_whole_number",
    "leading_int",
    "norm",
    "norm_or_default",
    "parse_iso_date",
    "parse_month_name_date",
    "split_raw",
    "split_tokens",
    "text_to_double",
    "text_to_int",
    "year_month",
    "year_of_key",
]
