"""Every film table, view and dashboard report over a few invented rows, with results worked out by hand.

Film 11 has two countries and two directors, film 12 no budget and no country,
film 17 no date and one country twice. Two more records are failed requests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cinelake.jobs import catalog as catalog_jobs
from cinelake.jobs import insights, movies
from cinelake.operators.aggregates import round_half_up
from cinelake.plans.enrichment import enrich_records, resolve_ids
from cinelake.plans.insights import volume_vs_rating
from cinelake.plans.movies import conform_api_records
from cinelake.sources import schemas
from cinelake.sources.files import read_parquet, write_dated_partition

DAY = dt.date(2026, 2, 2)


def crew(*members):
    return [{"id": k, "name": f"D{k}", "job": job, "gender": gender, "known_for_department": "Directing", "popularity": p} for k, job, gender, p in members]


def film(imdb, k, title, date, rating, votes, budget, countries, popularity, people, erro=None):
    details = {
        "erro": erro, "id": k, "title": title, "original_title": title.upper(), "runtime": 90, "release_date": date, "vote_average": rating,
        "vote_count": votes, "budget": budget, "revenue": 2 * budget, "origin_country": countries, "popularity": popularity, "imdb_id": imdb,
    }
    return {"id": imdb, "tmdb_id": k, "details": details, "credits": {"crew": people}, "dt": DAY}


RECORDS = [
    film("tt1", 11, "One", "2000-02-14", 6.0, 100, 1_000_000, ["US", "FR"], 1.0, crew((1, "Director", 1, 0.5), (2, "Director", 2, 3.0))),
    film("tt2", 12, "Two", "2000-06-01", 9.0, 10, 0, [], 2.0, crew((1, "Director", 1, 1.5), (3, "Writer", 2, 9.0)), erro=""),
    film("tt7", 17, "Seven", "", 7.5, 30, 5_000_000, ["BR", "BR"], 4.0, crew((4, "director", 0, 1.0), (5, "Director", 3, 2.0))),
    {"id": "tt8", "details": {"erro": "TMDB_ID_not_found"}, "dt": DAY},
    {"id": "tt9", "details": {"erro": "404"}, "dt": DAY},
]


SIZES = {
    "clean_api_trusted": 3, "combine_sources": 11, "dim_movie": 10, "dim_genero": 8, "dim_pais": 3, "dim_diretor": 3, "dim_data": 7,
    "fact_movie_rating": 4, "rating_base": 5, "movie_countries": 4, "movie_release_years": 5,
}


WOMAN, MAN, UNKNOWN = "Mulher", "Homem", "Não informado"

#: For each query, chosen columns and their rows in any order.
RESULTS = {
    movies.dim_genero: ("movie_id, genero", [("tt1", "drama"), ("tt1", "romance"), ("tt2", "comedy"), ("tt2", " romance"), *((f"tt{k}", "romance") for k in (3, 4, 6, 7))]),
    movies.dim_pais: ("movie_id, country_code", [("11", "US"), ("11", "FR"), ("17", "BR")]),
    movies.dim_diretor: ("director_id, nome_diretor, gender", [(1, "D1", 1), (2, "D2", 2), (5, "D5", 3)]),
    movies.dim_data: (
        "date_key, ano, mes, dia",
        [(20000214, 2000, 2, 14), (20000601, 2000, 6, 1), *((y * 10000 + 101, y, 1, 1) for y in (2000, 2010, 2015, 2020)), (None,) * 4],
    ),
    movies.fact_movie_rating: (
        "movie_id, director_id, date_key, notamedia, numerovotos",
        [("11", 1, 20000214, 6.0, 100), ("11", 2, 20000214, 6.0, 100), ("12", 1, 20000601, 9.0, 10), ("17", 5, None, 7.5, 30)],
    ),
    movies.rating_base: (
        "movie_id, nome_diretor, country_code, ano_lancamento",
        [("11", "D1", "US", 2000), ("11", "D1", "FR", 2000), ("11", "D2", "US", 2000), ("11", "D2", "FR", 2000), ("12", "D1", None, 2000)],
    ),
    movies.yearly_ratings: ("ano_lancamento, qtde_filmes, media_avaliacao, total_votos", [(2000, 2, 6.6, 410)]),
    movies.yearly_ratings_by_movie: ("ano_lancamento, qtde_filmes, media_avaliacao, total_votos", [(2000, 2, 7.5, 110)]),
    movies.director_gender: (
        "movie_id, nome_diretor, diretor_genero, diretor_popularity",
        [("11", "D1", WOMAN, 0.5), ("11", "D2", MAN, 3.0), ("12", "D1", WOMAN, 1.5), ("17", "D4", UNKNOWN, 1.0), ("17", "D5", UNKNOWN, 2.0)],
    ),
    movies.movie_countries: ("movie_id, country_code", [("11", "US"), ("11", "FR"), ("17", "BR"), ("17", "BR")]),
    movies.movie_budgets: ("movie_id, release_year, release_date, budget_usd, revenue_usd", [("11", 2000, dt.date(2000, 2, 14), 1_000_000, 2_000_000)]),
    movies.movie_release_years: ("movie_id, release_year", [("11", 2000)] * 4 + [("12", 2000)]),
    insights.kpi_summary: ("films, mean_rating, mean_budget", [(3, 7.5, 3_000_000.0)]),
    insights.rating_by_country: ("country_code, films, mean_rating", [("BR", 1, 7.5), ("FR", 1, 6.0), ("US", 1, 6.0)]),
    insights.films_by_country: ("country_code, films", [("BR", 1), ("FR", 1), ("US", 1)]),
    insights.volume_vs_rating: ("countries, correlation", [(3, None)]),
    insights.budget_by_year: ("release_year, films, mean_budget, total_budget", [(2000, 1, 1_000_000.0, 1_000_000)]),
    insights.rating_by_budget_band: ("band_no, band, films, mean_rating", [(2, "1M-10M", 2, 6.75)]),
    insights.budget_vs_rating: ("films, round(correlation, 9)", [(2, 1.0)]),
    insights.rating_budget_fit: ("films, round(slope, 9), round(intercept, 9), round(r2, 9)", [(2, 0.375, 5.625, 1.0)]),
    insights.director_gender_share: ("diretor_genero, directors, share", [(WOMAN, 1, 0.25), (MAN, 1, 0.25), (UNKNOWN, 2, 0.5)]),
    insights.popularity_by_director_gender: (
        "diretor_genero, films, mean_film_popularity, directors, mean_director_popularity",
        [(WOMAN, 2, 1.5, 1, 1.5), (MAN, 1, 1.0, 1, 3.0), (UNKNOWN, 1, 4.0, 2, 1.5)],
    ),
    insights.top_films: ("rank, movie_id, title, notamedia, numerovotos", [(1, "12", "Two", 9.0, 10), (2, "17", "Seven", 7.5, 30), (3, "11", "One", 6.0, 100)]),
    insights.top_films_per_year: ("release_year, rank, movie_id", [(2000, 1, "12"), (2000, 2, "11")]),
    insights.director_scorecard: ("director_id, nome_diretor, films, mean_rating, total_votes", [(1, "D1", 2, 7.5, 110), (2, "D2", 1, 6.0, 100), (5, "D5", 1, 7.5, 30)]),
    catalog_jobs.dim_country: ("country", [("brazil",), ("france",), ("unknown",)]),
    catalog_jobs.dim_genre: ("genre", [("dramas",), ("comedies",), ("kids' tv",)]),
}


def columns_of(text):
    """Split at commas outside brackets."""
    out, depth = [""], 0
    for c in text:
        depth += (c == "(") - (c == ")")
        if c == "," and not depth:
            out.append("")
        else:
            out[-1] += c
    return out


def test_more_films_and_better_ratings_correlate(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), ("b", 2, 4.0), ("c", 3, 6.0), ("d", 9, None)], "country_code string, films bigint, mean_rating double")
    found = volume_vs_rating(rows).first()
    assert found.countries == 3 and found.correlation == pytest.approx(1.0)


def test_rounding_takes_halves_up(spark):
    found = spark.sql("select * from values (2.345BD), (2.344BD), (-2.345BD), (null) as t(x)").select(round_half_up(F.col("x"), 2).alias("x"))
    assert [None if r.x is None else float(r.x) for r in found.collect()] == [2.35, 2.34, -2.35, None]


def test_nested_fields_are_cast_to_the_fixed_types(spark):
    loose = spark.createDataFrame(RECORDS[:1], schemas.API_RECORD).withColumn("details", F.col("details").withField("budget", F.lit("12")).withField("vote_average", F.lit(7)))
    found = conform_api_records(loose)
    assert found.schema.simpleString() == schemas.API_RECORD.simpleString()
    assert found.select("details.budget", "details.vote_average", "details.title").first() == (12, 7.0, "One")


def test_dated_snapshot(spark, scratch_dir):
    for day, n in [("2026-02-02", 2), ("2026-02-03", 3)]:
        write_dated_partition(spark.range(n), f"{scratch_dir}/days", day)
    assert read_parquet(spark, f"{scratch_dir}/days").count() == 5
    assert sorted(r.id for r in read_parquet(spark, f"{scratch_dir}/days", "2026-02-03").collect()) == [0, 1, 2]


def test_first_match_of_a_successful_lookup_counts(spark):
    lookups = [("a", 200, [(5,), (6,)]), ("b", 429, [(7,)]), ("c", 200, []), ("d", 200, [(0,)]), ("e", 200, None)]
    lookup = spark.createDataFrame([(*r, None) for r in lookups], schemas.ID_LOOKUP)
    wanted = spark.createDataFrame([(c,) for c in "abcdef"], "id string")
    assert {r.id: r.tmdb_id for r in resolve_ids(wanted, lookup).collect()} == {"a": 5, "b": None, "c": None, "d": None, "e": None, "f": None}


def test_records_keep_each_endpoint_alone(spark):
    bodies = [
        (5, "details", 200, json.dumps({"id": 5, "title": "Cinq é", "budget": 3, "genres": [{"id": 1, "name": "Drama"}]})),
        (5, "credits", 503, json.dumps({"status_message": "down"})),
    ]
    responses = spark.createDataFrame([(*b, None) for b in bodies], schemas.RESPONSES)
    ids = spark.createDataFrame([("a", 5), ("b", None)], "id string, tmdb_id bigint")
    found = {r.id: r for r in enrich_records(ids, responses, "2026-03-05").collect()}
    a, b = found["a"], found["b"]
    assert (a.details.erro, a.details.title, a.details.budget, a.details.genres[0].name) == (None, "Cinq é", 3, "Drama")
    assert (a.credits.erro, a.credits.crew, a.keywords.erro) == ("503", None, "404")
    assert (b.details.erro, b.details.id, b.credits.erro) == ("TMDB_ID_not_found", None, None)
    assert {(r.dt, r.source_file) for r in found.values()} == {(dt.date(2026, 3, 5), "romance_2026_03_05.json")}
