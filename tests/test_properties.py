"""Property tests: Spark expressions against plain-Python versions of the same
rules, on generated text (odd spacing, case, separators and impossible days)."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.functions.dates import MONTH_ABBREVIATIONS, parse_month_name_date
from cinelake.functions.text import split_tokens

MONTH_NAMES = [calendar.month_name[i] for i in range(1, 13)]
RULE = re.compile(r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")[a-z]* +([0-9]{1,2}),? ([0-9]{4})$")


def python_parse(text):
    if text is None or text.strip(" ") == "":
        return None
    m = RULE.match(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), MONTH_ABBREVIATIONS.index(m.group(1)) + 1, int(m.group(2)))
    except ValueError:
        return None


date_texts = st.builds(
    lambda lead, month, short, case, spaces, day, comma, gap, year: (
        lead + (month[:3] if short else month).__getattribute__(case)() + " " * spaces + str(day) + comma + " " * gap + str(year)
    ),
    st.sampled_from(["", " "]),
    st.sampled_from(MONTH_NAMES),
    st.booleans(),
    st.sampled_from(["title", "title", "lower", "upper"]),
    st.integers(1, 2),
    st.integers(0, 32),
    st.sampled_from([",", ""]),
    st.integers(1, 2),
    st.integers(1999, 2025),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(date_texts, st.text(max_size=12), st.none()), min_size=30, max_size=60))
def test_month_name_dates_match_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_month_name_date("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_parse(t), t


tokens = st.lists(st.sampled_from(["ann", " bo", "cy ", " ", "", "d'e", 'f "g"', "ü"]), min_size=0, max_size=8)


@SETTINGS
@given(st.lists(st.one_of(tokens.map(",".join), st.none()), min_size=20, max_size=40))
def test_cast_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", split_tokens("t").alias("s")).collect()}
    for i, t in enumerate(texts):
        expected = None if t is None else [x.strip(" ") for x in t.split(",") if x.strip(" ") != ""]
        assert got[i] == expected, t
