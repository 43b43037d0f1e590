"""DataFrame operators on small rows built here, odd rows included, checked
against brute-force Python versions of the same rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinelake.operators import aggregates as A
from cinelake.operators import cleaning as C
from cinelake.operators import relational as R


def test_rename_nullify_and_drop_empty(spark):
    df = spark.createDataFrame([("\\N", " \\N", "x"), (None, "\\N", None), ("a", "b", "\\N")], "tituloPincipal string, b string, c string")
    out = C.drop_empty_rows(C.nullify_sentinels(C.rename_columns(df, {"tituloPincipal": "tituloPrincipal", "absent": "z"})))
    assert out.columns == ["tituloPrincipal", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(None, " \\N", "x"), ("a", "b", None)]


def test_casts_normalize_and_fill(spark):
    df = spark.createDataFrame([(" 12 ", "7.5", " Drama ", None), ("x", "NaN", "ROMANCE", " "), (None, "", "", "Brazil")], "n string, r string, g string, k string")
    out = C.fill_blank(C.normalize_text(C.cast_columns(df, {"n": "int", "r": "double"}), lower_cols=["g"]), {"k": "unknown"})
    assert [tuple(r) for r in out.collect()] == [(12, 7.5, "drama", "unknown"), (None, None, "romance", "unknown"), (None, None, "", "brazil")]


def test_filters(spark):
    df = spark.createDataFrame(
        [("Drama,Romance", 2000, 101.0, 6.0, None, " "), ("comedy", 2021, 500.0, 9.0, "", "x"), (None, 2010, 100.0, 7.0, "404", None)],
        "g string, y int, v double, r double, erro string, t string",
    )
    assert C.filter_contains(df, "g", "ROMANCE").count() == 1
    assert C.filter_range(df, "y", 2000, 2020).count() == 2
    assert C.filter_thresholds(df, above={"v": 100}, at_least={"r": 6}).count() == 2
    assert C.drop_error_records(df, "erro").count() == 2
    assert C.filter_not_null(df, ["g"]).count() == 2
    assert C.filter_not_blank(df, "t").count() == 1
    assert C.filter_equals(df, "g", "COMEDY", ignore_case=True).count() == 1
    assert C.filter_equals(df, "g", "COMEDY").count() == 0


def test_generators(spark):
    df = spark.createDataFrame(
        [("m1", ["a", None, "a"], [{"id": 1, "job": "Director"}, {"id": 2, "job": "Writer"}], "x, y,,x"), ("m2", [], None, None), ("m3", None, [], " , ")],
        "id string, arr array<string>, crew array<struct<id:bigint,job:string>>, txt string",
    )
    assert [tuple(r) for r in R.explode_values(df, ["id"], "arr", "v").collect()] == [("m1", "a"), ("m1", None), ("m1", "a")]
    crew = R.explode_structs(df, ["id"], "crew", {"crew_id": "id", "crew_job": "job"})
    assert [tuple(r) for r in crew.collect()] == [("m1", 1, "Director"), ("m1", 2, "Writer")]
    assert [tuple(r) for r in R.split_to_rows(df, ["id"], "txt", "tok").collect()] == [("m1", "x"), ("m1", "y"), ("m1", "x")]
    assert R.lateral_unnest(df, "arr", "e").count() == 3


def test_dedupe_by_key_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randint(0, 30)}")
        rows.append((key, rng.choice([None, "b", "a", "c"]), rng.choice([None, 1, 2, 3]), i))
    df = spark.createDataFrame(rows, "k string, t string, n int, i int").repartition(5)

    def brute(descending):
        best = {}
        for k, t, n, i in rows:
            def order(tup):
                parts = []
                for v in tup:
                    parts.append((v is None, v if v is not None else 0) if not descending else (v is not None, v if v is not None else 0))
                return parts
            cand = (k, t, n, i)
            cur = best.get(k)
            rank = order((t, n)) + [(False, i)] if not descending else order((t, n)) + [(True, i)]
            if cur is None or (rank < cur[0] if not descending else rank > cur[0]):
                best[k] = (rank, cand)
        return sorted((v[1] for v in best.values()), key=str)

    asc = sorted((tuple(r) for r in R.dedupe_by_key(df, ["k"], ["t", "n"]).collect()), key=str)
    desc = sorted((tuple(r) for r in R.dedupe_by_key(df, ["k"], ["t", "n"], descending=True).collect()), key=str)
    assert asc == brute(False)
    assert desc == brute(True)


def test_unions_keep_duplicates_and_widen(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, a string")
    b = spark.createDataFrame([("tt1", 2.5)], "id string, b double")
    out = R.union_by_name([a, b], types={"id": "string"})
    assert out.count() == 3 and dict((f.name, f.dataType.simpleString()) for f in out.schema.fields)["id"] == "string"
    assert R.union_all(a, a).count() == 4
    assert R.distinct_rows(a).count() == 1
    assert R.distinct_values(out, "a").count() == 1


def test_guarded_statistics(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    line = spark.createDataFrame([(float(i), 2.0 + 3.0 * i) for i in range(10)], "x double, y double")
    assert const.agg(A.pearson(F.col("x"), F.col("y"))).first()[0] is None
    assert single.agg(A.pearson(F.col("x"), F.col("y"))).first()[0] is None
    slope, intercept, r2 = A.least_squares(F.col("x"), F.col("y"))
    row = line.agg(slope, intercept, r2).first()
    assert abs(row[0] - 3.0) < 1e-9 and abs(row[1] - 2.0) < 1e-9 and abs(row[2] - 1.0) < 1e-9
    s2, i2, r22 = A.least_squares(F.col("y"), F.col("x"))
    assert const.agg(s2, i2, r22).first()[0] is None


def test_counts_sorts_and_preview(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "k string")
    counts = A.count_by(df, ["k"], "n")
    assert [tuple(r) for r in A.sort_descending(counts, "n", ["k"]).collect()] == [("b", 2), (None, 1), ("a", 1)]
    assert [r["k"] for r in A.sort_ascending(df, ["k"]).collect()] == ["a", "b", "b", None]
    assert [r["k"] for r in A.preview(df, 2, ["k"]).collect()] == ["a", "b"]
    assert A.count_rows(df).first()[0] == 4
