"""Films seen across both sources and over time: rating history, profiles and ratings for catalog titles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import parse_iso_date
from cinelake.functions.text import norm
from cinelake.operators.cleaning import q

STATE = ["numerovotos", "notamedia", "popularity"]


def rating_history(snapshots: DataFrame) -> DataFrame:
    """Periods in which a film's votes, rating and popularity stayed as they were.

    ``snapshots`` (movie_id, dt and the three figures) may have several rows for
    a film and day; the one with most votes counts, then the best rating, then
    the greatest popularity. A period ends the day before the next one starts,
    and the last has no end. A state that comes back later starts a new period.
    """
    days = snapshots.where("movie_id is not null and dt is not null").groupBy("movie_id", "dt").agg(F.max(F.struct(*STATE)).alias("state"))
    film = Window.partitionBy("movie_id").orderBy("dt")  # a film has one row a load day here
    begins = days.withColumn("before", F.lag("state").over(film)).where("before is null or not (state <=> before)")
    return begins.select(
        "movie_id",
        F.col("dt").alias("valid_from"),
        F.date_sub(F.lead("dt").over(film), 1).alias("valid_to"),
        "state.notamedia",
        "state.numerovotos",
        "state.popularity",
    )


LISTS = ["imdb_ids", "genres", "countries", "directors", "director_genders"]


def _named(pairs: DataFrame, kind: str, value: str) -> DataFrame:
    return pairs.select("movie_id", F.lit(kind).alias("kind"), F.col(value).alias("value"))


def film_profiles(films: DataFrame, api_ids: DataFrame, credits: DataFrame, countries: DataFrame, directors: DataFrame) -> DataFrame:
    """One row per film with its figures and the sorted lists that the film table is filtered by.

    ``films`` has each film's latest record, ``api_ids`` (movie_id, imdb_id) its
    ids in the credit file, ``credits`` (id, genero) that file's genre lists,
    ``countries`` (movie_id, country_code) and ``directors`` (movie_id,
    nome_diretor, diretor_genero) come from the star schema. All lists are
    gathered in one grouping of (film, list, value), so many credits and many
    countries add up instead of multiplying. Lists hold no NULL and no repeats.
    """
    api_ids = api_ids.distinct()
    genres = credits.select("id", F.explode(F.transform("genero", lambda g: F.trim(g))).alias("genre")).where("genre <> ''").distinct()
    genres = api_ids.join(genres, F.col("imdb_id") == F.col("id")).select("movie_id", "genre")
    parts = [
        _named(api_ids, "imdb_ids", "imdb_id"),
        _named(genres, "genres", "genre"),
        _named(countries, "countries", "country_code"),
        _named(directors, "directors", "nome_diretor"),
        _named(directors, "director_genders", "diretor_genero"),
    ]
    values = reduce(DataFrame.union, parts)
    lists = values.groupBy("movie_id").agg(*[F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("value")))).alias(k) for k in LISTS])
    none = F.array().cast("array<string>")
    return films.join(lists, "movie_id", "left").select(
        "movie_id",
        "title",
        F.year(parse_iso_date("release_date")).alias("release_year"),
        "notamedia",
        "numerovotos",
        "popularity",
        *[F.coalesce(F.col(k), none).alias(k) for k in LISTS],
    )


def catalog_film_ratings(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Rating and votes of the credit-file films that have a catalog film's title and release year.

    ``titles`` are cleaned catalog titles, ``credits`` trusted credit rows. Titles
    are compared trimmed and in lower case, with the film's main and its original
    title; all matches stay. Each film is reduced to its different titles before
    the join, so its credit rows give no repeats.
    """

    def key(title) -> F.Column:
        return F.nullif(F.lower(F.trim(title)), F.lit(""))

    names = F.array_distinct(F.array(key(q("tituloPrincipal")), key(q("tituloOriginal"))))
    rated = credits.where("id is not null").select(
        F.explode(names).alias("name"), F.col("anoLancamento").alias("year"), F.col("id").alias("film_id"), F.col("notaMedia").alias("notamedia"), F.col("numeroVotos").alias("numerovotos")
    )
    films = titles.where("type = 'movie'").select("show_id", "title", key(F.col("title")).alias("name"), F.col("release_year").alias("year"))
    matches = films.join(rated.where("name is not null").distinct(), ["name", "year"])
    return matches.select("show_id", "title", "film_id", "notamedia", "numerovotos").distinct()


def source_conflicts(api: DataFrame, credits: DataFrame) -> DataFrame:
    """Titles, release years and runtimes on which a film's API records and credit rows disagree.

    ``api`` holds usable API records, ``credits`` trusted credit rows. Both are
    reduced to their different values of each film and field before they meet,
    so further load days and credit rows with the same values cost nothing.
    """

    def values(df: DataFrame, as_name: str, **fields: F.Column) -> DataFrame:
        each = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("string").alias(as_name)) for k, v in fields.items()])
        return df.where("id is not null").select(F.col("id").alias("imdb_id"), F.inline(each)).where(F.col(as_name).isNotNull()).distinct()

    released = F.year(parse_iso_date("details.release_date"))
    ours = values(api, "api_value", title=norm("details.title"), release_year=released, runtime=F.col("details.runtime"))
    theirs = values(credits, "file_value", title=norm("tituloPrincipal"), release_year=F.col("anoLancamento"), runtime=F.col("tempoMinutos"))
    return ours.join(theirs, ["imdb_id", "field"]).where("api_value <> file_value")
