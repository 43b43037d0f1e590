"""Dashboard, partnership and conflict reports, with results worked out by hand or by brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cinelake.jobs.catalog import cast_partnerships as partnerships_of_all
from cinelake.jobs.insights import dashboard_refresh, kpi_summary, rating_factors, top_films
from cinelake.operators.aggregates import fit_factors
from cinelake.plans import insights as plan
from cinelake.plans.films import source_conflicts
from cinelake.sources.catalog import publish_tables


def fitted(spark, rows):
    found = fit_factors(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]).collect()
    assert [r.term for r in found] == ["intercept", "a", "b"]
    assert len({(r.n, r.r2) for r in found}) == 1
    return [r.coefficient for r in found], found[0].n, found[0].r2


def test_fit_equals_a_direct_solution(spark):
    draw = random.Random(3)
    rows = [(draw.gauss(6, 1), draw.random() * 300, float(draw.randrange(-30, 25))) for _ in range(200)]
    y, a, b = np.array(rows).T
    direct, rest, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), a, b]), y, rcond=None)
    found, n, r2 = fitted(spark, rows)
    assert found == pytest.approx(list(direct)) and n == 200
    assert r2 == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum())


def test_exact_plane_and_constant_target(spark):
    points = [(1.0, 0.0), (0.0, 1.0), (2.0, 5.0), (3.0, 1.0)]
    found, n, r2 = fitted(spark, [(1 + 2 * a - 3 * b, a, b) for a, b in points])
    assert found == pytest.approx([1, 2, -3]) and (n, r2) == (4, pytest.approx(1))
    found, n, r2 = fitted(spark, [(0.1, a, b) for a, b in points])
    assert found == pytest.approx([0.1, 0, 0]) and r2 is None


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 1.0, 1.0)],
        [(float(k), 0.1, float(k * k)) for k in range(7)],
        [(float(k % 3), 0.1 * k, 0.7 - 0.3 * k) for k in range(50)],
    ],
    ids=["none", "too few", "constant", "dependent"],
)
def test_no_single_fit_gives_null(spark, rows):
    assert fitted(spark, rows) == ([None] * 3, len(rows), None)


def test_rating_factors_of_films(spark, tables_mid):
    films = spark.createDataFrame(
        [("1", 1_000_000, 7.0, "2001-05-01"), ("2", 3_000_000, 8.0, "1999-01-01"), ("3", 2_000_000, 5.0, "2010-01-01"), ("4", 5_000_000, 6.5, "2004-01-01"),
         ("5", 4_000_000, 6.0, "2008-02-02"), ("6", 0, 1.0, "2001-01-01"), ("7", 9, None, "2001-01-01"), ("8", 9, 1.0, "2001")],
        "movie_id string, budget bigint, notamedia double, release_date string",
    )
    credits = spark.createDataFrame([("1", "Mulher"), ("1", "Mulher"), ("1", "Homem"), ("3", "Homem"), ("4", "Mulher"), ("9", "Mulher")], "movie_id string, diretor_genero string")
    factors = np.array([(1, 1, 1, 1), (1, 3, -1, 0), (1, 2, 10, 0), (1, 5, 4, 1), (1, 4, 8, 0)], float)
    direct = np.linalg.lstsq(factors, np.array([7, 8, 5, 6.5, 6]), rcond=None)[0]
    found = plan.rating_factors(films, credits).collect()
    assert [r.term for r in found] == ["intercept", "budget_millions", "years_since_2000", "woman_director"]
    assert [r.coefficient for r in found] == pytest.approx(list(direct)) and {r.films for r in found} == {5}
    assert rating_factors(spark, tables_mid).count() == 4


def test_partnerships_match_all_pairs(spark, tables_mid):
    want = Counter()
    for row in spark.read.parquet(f"{tables_mid}/titles_raw.parquet").select("cast").collect():
        want.update(combinations(sorted({x.strip(" ") for x in (row["cast"] or "").lower().split(",")} - {""}), 2))
    assert {(r.person_a, r.person_b): r.titles for r in partnerships_of_all(spark, tables_mid).collect()} == want


def test_conflicts_list_each_pair_of_values_once(spark):
    api = [("t1", ("Love", "2001-01-01", 90)), ("t1", (" LOVE", "2001-05-01", 0)), ("t1", ("Love ", "2001", 90)), ("t2", ("É", None, None)), ("t3", ("x", None, 1)), (None, ("x", None, 1))]
    credits = [("t1", "love", 2002, 90), ("t1", "Love", 2002, 90), ("t1", "lové", None, 90), ("t2", "é", 2000, 5), ("t4", "y", 1, 1), (None, "y", 1, 1)]
    found = source_conflicts(
        spark.createDataFrame(api, "id string, details struct<title string, release_date string, runtime bigint>"),
        spark.createDataFrame(credits, "id string, tituloPrincipal string, anoLancamento int, tempoMinutos int"),
    )
    assert found.columns == ["imdb_id", "field", "api_value", "file_value"]
    assert sorted(map(tuple, found.collect())) == [("t1", "release_year", "2001", "2002"), ("t1", "runtime", "0", "90"), ("t1", "title", "love", "lové")]


def test_failed_publication_keeps_earlier_tables(spark, scratch_dir):
    def tables(a, b="1"):
        return {"published_a": spark.range(a), "published_b": spark.range(2).selectExpr(f"{b} AS x")}

    publish_tables(tables(3), f"{scratch_dir}/one")
    with pytest.raises(Exception, match="made to fail"):
        publish_tables(tables(5, "CAST(raise_error('made to fail') AS INT)"), f"{scratch_dir}/two")
    assert spark.table("published_a").count() == 3 and spark.table("published_b").count() == 2
    publish_tables(tables(4, "'text'"), f"{scratch_dir}/three")
    assert spark.table("published_a").count() == 4 and spark.table("published_b").first().x == "text"


def test_dashboard_figures_come_from_published_tables(spark, tables_mid):
    first = sorted(map(tuple, dashboard_refresh(spark, tables_mid).collect()), key=repr)
    assert first == sorted(map(tuple, dashboard_refresh(spark, tables_mid).collect()), key=repr)
    sizes = Counter(panel for panel, _, _ in first)
    panels = ["rating_by_country", "films_by_country", "budget_by_year", "rating_by_budget_band", "director_gender_share", "top_films"]
    assert sizes == {"kpi_summary": 3} | {name: spark.table(name).count() for name in panels}
    kpi = kpi_summary(spark, tables_mid).first().asDict()
    assert {item: value for panel, item, value in first if panel == "kpi_summary"} == pytest.approx(kpi)
    best = {r.movie_id: r.notamedia for r in top_films(spark, tables_mid).collect()}
    assert {item: value for panel, item, value in first if panel == "top_films"} == best
