"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake.functions import (
    date_key,
    date_or_year,
    duration_unit,
    duration_value,
    first_element,
    gender_label,
    leading_int,
    parse_iso_date,
    parse_month_name_date,
    split_tokens,
    text_to_double,
    text_to_int,
    year_of_key,
)


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_month_name_dates(spark):
    values = [
        "September 25, 2021",
        "Sep 9, 2019",
        " August 4, 2017",
        "march 4, 2018",
        "February 30, 2020",
        "Sep/9/2019",
        "Sept 5 2020",
        "",
        None,
        "Jan  2, 2011",
        "January 2,  2011",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_month_name_date("v")).collect()]
    assert got == [
        dt.date(2021, 9, 25),
        dt.date(2019, 9, 9),
        None,
        None,
        None,
        None,
        dt.date(2020, 9, 5),
        None,
        None,
        dt.date(2011, 1, 2),
        None,
    ]


def test_lenient_month_name_dates(spark):
    values = [" August 4, 2017", "march 4, 2018", "SEPTEMBER 1, 2019", "   ", None]
    got = [r[0] for r in one_col(spark, values).select(parse_month_name_date("v", lenient=True)).collect()]
    assert got == [dt.date(2017, 8, 4), dt.date(2018, 3, 4), dt.date(2019, 9, 1), None, None]


def test_duration_split(spark):
    values = ["90 min", "2 seasons", "1 season", "min", "1h 30min", None, "abc"]
    rows = one_col(spark, values).select(duration_value("v"), duration_unit("v")).collect()
    assert [tuple(r) for r in rows] == [
        (90, "min"),
        (2, "season"),
        (1, "season"),
        (0, "min"),
        (1, "min"),
        (None, None),
        (None, None),
    ]


def test_leading_int(spark):
    values = ["  42abc", "-3 x", "x1", "", None]
    got = [r[0] for r in one_col(spark, values).select(leading_int("v")).collect()]
    assert got == [42, -3, 0, 0, None]


def test_numeric_text(spark):
    values = ["12", " 7 ", "7.5", "NaN", "\\N", "", "abc", "-4", None, "Infinity"]
    rows = one_col(spark, values).select(text_to_int("v"), text_to_double("v")).collect()
    assert [r[0] for r in rows] == [12, 7, None, None, None, None, None, -4, None, None]
    assert [r[1] for r in rows] == [12.0, 7.0, 7.5, None, None, None, None, -4.0, None, None]


def test_iso_dates_and_keys(spark):
    df = spark.createDataFrame(
        [("2009-03-11", None), ("", 2001), (None, None), ("bad", 1999), ("2020-02-30", None)],
        "d string, y int",
    )
    rows = df.select(
        parse_iso_date("d").alias("p"), date_or_year("d", "y").alias("dy")
    ).select("p", "dy", date_key("dy").alias("k"), year_of_key(date_key("dy")).alias("yk")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2009, 3, 11), dt.date(2009, 3, 11), 20090311, 2009),
        (None, dt.date(2001, 1, 1), 20010101, 2001),
        (None, None, None, None),
        (None, dt.date(1999, 1, 1), 19990101, 1999),
        (None, None, None, None),
    ]


def test_gender_labels_and_first_element(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, []), (0, None), (None, [0])], "g bigint, a array<int>")
    rows = df.select(gender_label("g"), first_element("a")).collect()
    assert [tuple(r) for r in rows] == [("Mulher", 5), ("Homem", None), ("Não informado", None), ("Não informado", 0)]


def test_split_tokens_keeps_repeats_and_drops_blanks(spark):
    df = one_col(spark, ["ann lee,,ann lee", " , x ", ",", None, 'cy "ace" roe'])
    got = [r[0] for r in df.select(split_tokens(F.col("v"))).collect()]
    assert got == [["ann lee", "ann lee"], ["x"], [], None, ['cy "ace" roe']]
