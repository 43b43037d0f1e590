"""Readers and writers: round trips in fresh folders, malformed lines,
quotes and line breaks, reruns and survival of other days' partitions."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from cinelake.jobs import platform
from cinelake.operators.quality import InputError, check_columns, validate_input
from cinelake.sources.catalog import land_raw, register_dataset
from cinelake.sources.files import (
    batch_label,
    read_csv_inferred,
    read_csv_report,
    read_delimited_tolerant,
    read_json_batches,
    write_clustered,
    write_csv,
    write_dated_partition,
    write_json_batches,
)
from cinelake.sources.schemas import API_RECORD


def test_tolerant_delimited_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "movies.txt")
    # Made-up lines: one too long, one too short, quotes and a sentinel.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a|b|c\n")
        fh.write('1|"x|y\n')
        fh.write("2|p|q|extra\n")
        fh.write("3|only\n")
        fh.write("4|\\N|ü\n")
    rows = [tuple(r) for r in read_delimited_tolerant(spark, path).orderBy("a").collect()]
    assert rows == [("1", '"x', "y"), ("3", "only", None), ("4", "\\N", "ü")]


def test_inferred_csv_keeps_quotes_newlines_and_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "titles.csv")
    # Made-up rows with doubled quotes, an embedded line break, NA and blanks.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("show_id,title,release_year,note\n")
        fh.write('s1,"Say ""hi""",2020,NA\n')
        fh.write('s2,"two\nlines",2019,\n')
        fh.write('s3,"",2018," "\n')
    df = read_csv_inferred(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["release_year"] == "int"
    rows = {r["show_id"]: r for r in df.collect()}
    assert rows["s1"]["title"] == 'Say "hi"' and rows["s1"]["note"] == "NA"
    assert rows["s2"]["title"] == "two\nlines" and rows["s2"]["note"] is None
    assert rows["s3"]["title"] is None and rows["s3"]["note"] == " "


def test_a_large_inferred_csv_is_split_between_tasks(spark, tmp_path):
    rows = [[f"s{k}", f'say "{k}",\nagain', k if k < 290 else 3_000_000_000, "", k / 4] for k in range(300)]
    with open(tmp_path / "titles.csv", "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator="\n").writerows([["show_id", "the title", "n", "none", "x"], *rows])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_csv_inferred(spark, str(tmp_path / "titles.csv"))
        assert df.dtypes == [("show_id", "string"), ("the title", "string"), ("n", "bigint"), ("none", "string"), ("x", "double")]
        assert sorted(map(tuple, df.collect())) == sorted((a, b, c, None, e) for a, b, c, _, e in rows)
        assert df.select(F.spark_partition_id()).distinct().count() > 5
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_dated_partitions_replace_only_their_day(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    a = spark.createDataFrame([(1,), (2,)], "v int")
    write_dated_partition(a, store, "2026-01-01")
    write_dated_partition(a.limit(1), store, "2026-01-02")
    write_dated_partition(a.where("v = 2"), store, "2026-01-01")
    write_dated_partition(a.where("v = 2"), store, "2026-01-01")
    got = sorted((str(r["dt"]), r["v"]) for r in spark.read.parquet(store).collect())
    assert got == [("2026-01-01", 2), ("2026-01-02", 1)]


def test_json_batches_round_trip(spark, scratch_dir, tables_small):
    raw = spark.read.schema(API_RECORD).parquet(os.path.join(tables_small, "api_raw.parquet"))
    folder = write_json_batches(raw, scratch_dir, "2026-03-05", size=7)
    back = read_json_batches(spark, folder, API_RECORD)
    assert back.count() == raw.count()
    assert back.groupBy("batch").count().agg(F.max("count")).first()[0] <= 7
    assert back.drop("batch").exceptAll(raw).count() == 0 and raw.exceptAll(back.drop("batch")).count() == 0
    text = spark.read.text(folder + "/batch=*").collect()
    assert any("\\u" not in r[0] and any(ord(ch) > 127 for ch in r[0]) for r in text)


def test_land_raw_skips_missing_and_reruns(spark, scratch_dir, tables_small):
    sources = {n: os.path.join(tables_small, f"{n}.parquet") for n in ["movies_raw", "titles_raw", "series_raw"]}
    first = {r["source"]: r["rows"] for r in land_raw(spark, sources, scratch_dir, "2026-03-05").collect()}
    land_raw(spark, sources, scratch_dir, "2026-03-06")
    again = {r["source"]: r["rows"] for r in land_raw(spark, sources, scratch_dir, "2026-03-05").collect()}
    assert first == again and set(first) == {"movies_raw", "titles_raw"}
    assert first["movies_raw"] == spark.read.parquet(sources["movies_raw"]).count()
    assert os.path.isdir(os.path.join(scratch_dir, "movies_raw", "2026-03-06"))


def test_register_dataset_twice(spark, scratch_dir, tables_small):
    path = os.path.join(scratch_dir, "api")
    write_dated_partition(spark.read.parquet(os.path.join(tables_small, "api_raw.parquet")), path)
    register_dataset(spark, "api_registered", path, partitioned=True)
    table = register_dataset(spark, "api_registered", path, partitioned=True)
    assert table.select("dt").distinct().count() > 1


def test_validation_stops_on_missing_input_and_column(spark, tables_small):
    with pytest.raises(InputError):
        validate_input(spark, os.path.join(tables_small, "series_raw.parquet"), ["id"], "series_raw")
    df = spark.read.parquet(os.path.join(tables_small, "movies_raw.parquet"))
    with pytest.raises(InputError, match="missing"):
        check_columns(df, ["id", "no_such_column"], "movies_raw")
    report = platform.validate_inputs(spark, tables_small)
    assert report.where("NOT present").count() == 0


def test_profiling_reports(spark, tables_small):
    audit = {r["table_name"]: (r["rows"], r["columns"]) for r in platform.audit_counts(spark, tables_small).collect()}
    assert audit["movies_raw"][1] == 15 and audit["titles_raw"][1] == 12
    schema = platform.describe_schema(spark, tables_small).where("table_name = 'movies_raw'").orderBy("position").collect()
    assert schema[1]["column_name"] == "tituloPincipal" and schema[0]["data_type"] == "string"


def test_clustered_multi_day_write_keeps_rows_and_days(spark, scratch_dir, tables_small):
    store = os.path.join(scratch_dir, "clustered")
    raw = spark.read.schema(API_RECORD).parquet(os.path.join(tables_small, "api_raw.parquet"))
    write_dated_partition(raw, store, cluster=True)
    # The partition column comes back last; compare by name.
    back = spark.read.schema(API_RECORD).parquet(store).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    first_day = raw.select("dt").distinct().orderBy("dt").first()["dt"]
    write_dated_partition(raw.where(F.col("dt") == first_day).limit(1), store)
    again = spark.read.parquet(store)
    assert again.where(F.col("dt") == first_day).count() == 1
    assert again.where(F.col("dt") != first_day).count() == raw.where(F.col("dt") != first_day).count()


def test_batch_labels_keep_all_digits(spark):
    numbers = [1, 99_999, 100_000, 100_007, 1_000_000]
    labels = spark.createDataFrame([(n,) for n in numbers], "n bigint").select(batch_label(F.col("n"))).collect()
    assert [r[0] for r in labels] == ["00001", "99999", "100000", "100007", "1000000"]


def test_a_day_rewritten_without_rows_is_empty(spark, scratch_dir):
    store = f"{scratch_dir}/days"
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    write_dated_partition(rows, store, "2026-01-01")
    write_dated_partition(rows, store, "2026-01-02")
    write_dated_partition(rows.where("v > 5"), store, "2026-01-01")
    assert [(str(r.dt), r.v) for r in spark.read.parquet(store).orderBy("v").collect()] == [("2026-01-02", 1), ("2026-01-02", 2)]


def test_reports_keep_tabs_blank_text_and_null(spark, scratch_dir):
    rows = [("ann", 1), ("ann\t", 2), ("", 3), (None, 4), (' "b", c ', 5), ("two\nlines", None)]
    df = spark.createDataFrame(rows, "name string, n int")
    write_csv(df, f"{scratch_dir}/report")
    assert sorted(map(tuple, read_csv_report(spark, f"{scratch_dir}/report", df.schema).collect()), key=str) == sorted(rows, key=str)


def test_clustered_layout_keeps_blank_text_and_null(spark, scratch_dir):
    rows = [("", 1), (None, 2), ("movie", 3), ("tv show\t", 4)]
    write_clustered(spark.createDataFrame(rows, "type string, n int"), f"{scratch_dir}/layout", sort_by=["type", "n"])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/layout").collect()), key=str) == sorted(rows, key=str)
