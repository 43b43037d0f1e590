"""Rating periods, film profiles and catalog matches, with results worked out by hand."""

from datetime import date

from cinelake.jobs.enrichment import api_latest_per_film
from cinelake.jobs.films import film_profiles as profiles_of_all
from cinelake.jobs.films import film_rating_history
from cinelake.plans.films import catalog_film_ratings, film_profiles, rating_history


def test_periods_join_equal_days_and_split_where_a_state_returns(spark):
    day = lambda k: date(2026, 2, k)
    rows = [
        ("1", day(2), 10, 6.0, 1.0), ("1", day(2), 9, 9.0, 9.0), ("1", day(5), 10, 6.0, 1.0), ("1", day(7), 11, 6.0, None), ("1", day(9), 10, 6.0, 1.0),
        ("2", day(3), None, None, None), ("2", day(4), None, None, None), (None, day(4), 1, 1.0, 1.0),
    ]
    found = rating_history(spark.createDataFrame(rows, "movie_id string, dt date, numerovotos bigint, notamedia double, popularity double"))
    assert sorted(found.collect(), key=lambda r: r[:2]) == [
        ("1", day(2), day(6), 6.0, 10, 1.0), ("1", day(7), day(8), 6.0, 11, None), ("1", day(9), None, 6.0, 10, 1.0), ("2", day(3), None, None, None, None),
    ]


def test_last_period_has_the_current_figures(spark, tables_mid):
    last = film_rating_history(spark, tables_mid).where("valid_to is null").select("movie_id", "notamedia", "numerovotos", "popularity")
    now = api_latest_per_film(spark, tables_mid).select("movie_id", "notamedia", "numerovotos", "popularity")
    assert sorted(map(repr, last.collect())) == sorted(map(repr, now.collect()))


def test_profile_lists_are_sorted_and_never_null(spark):
    make = spark.createDataFrame
    films = make([("1", "A", "2001-02-03", 6.0, 5, 1.0), ("2", "B", "", None, None, None)], "movie_id string, title string, release_date string, notamedia double, numerovotos bigint, popularity double")
    ids = make([("1", "tt2"), ("1", "tt1"), ("1", "tt1"), ("2", None)], "movie_id string, imdb_id string")
    credits = make([("tt1", ["drama", " romance", ""]), ("tt1", ["drama"]), ("tt2", ["war"]), ("tt9", ["x"]), (None, ["y"]), ("tt1", None)], "id string, genero array<string>")
    countries = make([("1", "US"), ("1", "BR"), ("1", None)], "movie_id string, country_code string")
    directors = make([("1", "Zoe", "Mulher"), ("1", "Ana", "Mulher"), ("1", None, "Homem")], "movie_id string, nome_diretor string, diretor_genero string")
    found = {r.movie_id: tuple(r)[2:] for r in film_profiles(films, ids, credits, countries, directors).collect()}
    assert found["1"] == (2001, 6.0, 5, 1.0, ["tt1", "tt2"], ["drama", "romance", "war"], ["BR", "US"], ["Ana", "Zoe"], ["Homem", "Mulher"])
    assert found["2"] == (None, None, None, None, [], [], [], [], [])


def test_every_film_has_one_profile(spark, tables_mid):
    ids = [r.movie_id for r in profiles_of_all(spark, tables_mid).select("movie_id").collect()]
    assert len(ids) == len(set(ids)) == api_latest_per_film(spark, tables_mid).count()


def test_catalog_films_match_on_either_title_and_the_year(spark):
    titles = spark.createDataFrame(
        [("s1", "movie", "amor é", 2001), ("s2", "tv show", "amor é", 2001), ("s3", "movie", "amor e", 2001), ("s4", "movie", None, 2001), ("s5", "movie", " ", 2001), ("s6", "movie", "love", 2001)],
        "show_id string, type string, title string, release_year int",
    )
    rows = [("tt1", "Amor É", "amor é ", 2001, 7.0, 5), ("tt1", "Amor É", "amor é ", 2001, 7.0, 5), ("tt1", "Love", "AMOR É", 2001, 7.0, 5), ("tt2", "AMOR É", None, 2002, 1.0, 1), ("tt3", " ", "Amor É", 2001, None, None), (None, "Love", "x", 2001, 1.0, 1)]
    credits = spark.createDataFrame(rows, "id string, tituloPrincipal string, tituloOriginal string, anoLancamento int, notaMedia double, numeroVotos int")
    found = {tuple(r) for r in catalog_film_ratings(titles, credits).collect()}
    assert found == {("s1", "amor é", "tt1", 7.0, 5), ("s1", "amor é", "tt3", None, None), ("s6", "love", "tt1", 7.0, 5)}
    assert catalog_film_ratings(titles, credits).count() == 3
