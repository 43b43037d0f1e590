"""Movies pipeline, second half: star schema over the combined table and the
rating views on top of it.

Dimensions are deduplicated with grouped ``min`` aggregates (map-side
combined, so the film holding a tenth of all credit rows and the director
on 8% of films do not pile up in one task). Crew entries are unnested with
``inline(arrays_zip(...))`` so the scan reads only the crew fields used.
Joins are left to adaptive execution, which broadcasts a side only after
measuring it and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.dates import date_key, date_or_year, parse_iso_date, year_of_key
from cinelake.functions.labels import gender_label
from cinelake.operators.aggregates import round_half_up
from cinelake.operators.relational import dedupe_by_key, explode_structs
from cinelake.plans.movies import CLEAN_API_TRUSTED_SQL, CLEAN_MOVIES_TRUSTED_SQL, COMBINE_SOURCES_SQL

DIRECTOR_JOB = "Director"

CREW_FIELDS = {
    "crew_id": "id",
    "crew_name": "name",
    "crew_job": "job",
    "crew_gender": "gender",
    "crew_department": "known_for_department",
    "crew_popularity": "popularity",
}


def release_dt(combined: DataFrame) -> F.Column:
    """A row's release date: the parsed ISO date, else 1 January of its year."""
    return date_or_year(F.col("release_date"), F.col("release_year"))


def dim_movie(combined: DataFrame) -> DataFrame:
    """One row per combined id with titles and runtime from its smallest row.

    A film's credit rows mostly repeat its titles; ``distinct`` collapses them
    by hashing, so that the minimum sorts few rows.
    """
    films = combined.select(
        F.col("id").alias("movie_id"), "tituloprincipal", "titulooriginal", "tempominutos"
    ).distinct()
    return dedupe_by_key(films, ["movie_id"], ["tituloprincipal", "titulooriginal", "tempominutos"])


def dim_movie_imdb_key(api_side: DataFrame, csv_side: DataFrame) -> DataFrame:
    """Film dimension keyed by IMDb id, from the two sides of the combined table.

    API rows are keyed by their ``imdb_id`` (rows without one are dropped),
    CSV rows by their own id. When a key has API rows an API row supplies
    the values, otherwise a CSV row; among candidates the smallest
    (titles, runtime) tuple wins.
    """
    cols = ["tituloprincipal", "titulooriginal", "tempominutos"]
    api = api_side.where(F.col("imdb_id").isNotNull()).select(
        F.col("imdb_id").alias("movie_id"), F.lit(0).alias("_src"), *cols
    )
    csv = csv_side.select(F.col("id").alias("movie_id"), F.lit(1).alias("_src"), *cols)
    best = dedupe_by_key(api.unionByName(csv), ["movie_id"], ["_src", *cols])
    return best.select("movie_id", *cols)


def dim_genero(combined: DataFrame) -> DataFrame:
    """Distinct film and genre pairs from the CSV genre lists, tokens as stored."""
    return combined.select(F.col("id").alias("movie_id"), F.explode("generos_csv").alias("genero")).distinct()


def origin_countries(combined: DataFrame) -> DataFrame:
    """Film and origin-country pairs as stored, repeats kept."""
    return combined.select(F.col("id").alias("movie_id"), F.explode("origin_country").alias("country_code"))


def dim_pais(combined: DataFrame) -> DataFrame:
    """Distinct film and origin-country pairs."""
    return origin_countries(combined).distinct()


def crew_entries(combined: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per crew entry of each combined row, with the row id and chosen columns."""
    return explode_structs(combined, ["id", *(extra or [])], "crew", CREW_FIELDS)


def dim_diretor(combined: DataFrame) -> DataFrame:
    """One row per crew id credited exactly as 'Director'."""
    directors = crew_entries(combined).where(F.col("crew_job") == DIRECTOR_JOB).select(
        F.col("crew_id").alias("director_id"),
        F.col("crew_name").alias("nome_diretor"),
        F.col("crew_gender").alias("gender"),
        F.col("crew_department").alias("known_for_department"),
    ).distinct()
    return dedupe_by_key(directors, ["director_id"], ["nome_diretor", "gender", "known_for_department"])


def dim_data(combined: DataFrame) -> DataFrame:
    """Observed release dates with their key and parts; one all-NULL row for missing dates."""
    dates = combined.select(release_dt(combined).alias("dt")).distinct()
    return dates.select(
        "dt",
        date_key("dt").alias("date_key"),
        F.year("dt").alias("ano"),
        F.month("dt").alias("mes"),
        F.dayofmonth("dt").alias("dia"),
    )


def fact_movie_rating(combined: DataFrame) -> DataFrame:
    """One row per 'Director' credit of each row, with date key, rating and votes."""
    rows = combined.select(
        "id", "crew", "notamedia", "numerovotos", date_key(release_dt(combined)).alias("date_key")
    )
    credits = crew_entries(rows, ["date_key", "notamedia", "numerovotos"]).where(F.col("crew_job") == DIRECTOR_JOB)
    return credits.select(
        F.monotonically_increasing_id().alias("fact_id"),
        F.col("id").alias("movie_id"),
        F.col("crew_id").alias("director_id"),
        "date_key",
        "notamedia",
        "numerovotos",
    )


def star_schema(combined: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and the fact, keyed by table name."""
    return {
        "dim_movie": dim_movie(combined),
        "dim_genero": dim_genero(combined),
        "dim_pais": dim_pais(combined),
        "dim_diretor": dim_diretor(combined),
        "dim_data": dim_data(combined),
        "fact_movie_rating": fact_movie_rating(combined),
    }


#: Combined columns that the tables of :func:`rating_star` are built from.
RATING_SOURCE_COLUMNS = [
    "id", "tituloprincipal", "titulooriginal", "tempominutos", "release_date", "release_year",
    "crew", "origin_country", "notamedia", "numerovotos",
]

API_ID_PATTERN = r"^-?[0-9]+$"


def rating_star(api_side: DataFrame, csv_side: DataFrame) -> dict[str, DataFrame]:
    """The star tables the rating views join, built from what can reach the fact.

    The fact holds API rows only, whose ids are decimal text, so a film
    dimension row can join it only if its id is decimal text: ``csv_side``
    may therefore be pre-filtered to such ids (see :func:`may_join_api_ids`)
    and the joined result is unchanged. A date dimension row is a function of
    its date alone, so the dates of the API rows give every row the fact can
    join. Countries and directors exist only on API rows.
    """
    return {
        "dim_movie": dim_movie(api_side.unionByName(csv_side)),
        "dim_pais": dim_pais(api_side),
        "dim_diretor": dim_diretor(api_side),
        "dim_data": dim_data(api_side),
        "fact_movie_rating": fact_movie_rating(api_side),
    }


def may_join_api_ids(movies_raw: DataFrame) -> DataFrame:
    """Raw film-credit rows whose id is decimal text, the only ones that can share an API id."""
    return movies_raw.where(F.col("id").rlike(API_ID_PATTERN))


RATING_BASE_COLUMNS = [
    "movie_id",
    "tituloprincipal",
    "titulooriginal",
    "ano_lancamento",
    "notamedia",
    "numerovotos",
    "date_key",
    "director_id",
    "nome_diretor",
    "director_gender",
    "country_code",
]


def rating_base(star: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to film and date (inner) and to director and country (left).

    Pass stored tables: adaptive execution can split a hot film or director
    only where no join side comes straight from an aggregate on the join key.
    """
    fact = star["fact_movie_rating"].select("movie_id", "director_id", "date_key", "notamedia", "numerovotos")
    movie = star["dim_movie"].select("movie_id", "tituloprincipal", "titulooriginal")
    dates = star["dim_data"].select("date_key", F.col("ano").alias("ano_lancamento")).where(F.col("date_key").isNotNull())
    director = star["dim_diretor"].select("director_id", "nome_diretor", F.col("gender").alias("director_gender"))
    country = star["dim_pais"].select("movie_id", "country_code")
    joined = (
        fact.join(movie, "movie_id", "inner")
        .join(dates, "date_key", "inner")
        .join(director, "director_id", "left")
        .join(country, "movie_id", "left")
    )
    return joined.select(*RATING_BASE_COLUMNS)


def _yearly(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("ano_lancamento")
        .agg(
            F.count_distinct("movie_id").alias("qtde_filmes"),
            round_half_up(F.avg(F.col("notamedia").cast("decimal(30,12)")), 2).alias("media_avaliacao"),
            F.sum("numerovotos").cast("bigint").alias("total_votos"),
        )
        .orderBy("ano_lancamento")
    )


def yearly_ratings(base: DataFrame) -> DataFrame:
    """Per year over every base row (join-inflated): distinct films, mean rating, total votes."""
    return _yearly(base)


def yearly_ratings_by_movie(base: DataFrame) -> DataFrame:
    """Per year with each distinct film version counted once."""
    return _yearly(base.select("ano_lancamento", "movie_id", "notamedia", "numerovotos").distinct())


def director_credits(combined: DataFrame) -> DataFrame:
    """Crew entries whose lowercased job is 'director', with the gender label."""
    crew = crew_entries(combined).where(F.lower(F.col("crew_job")) == DIRECTOR_JOB.lower())
    return crew.select(
        F.col("id").alias("movie_id"),
        "crew_id",
        F.col("crew_name").alias("nome_diretor"),
        gender_label("crew_gender").alias("diretor_genero"),
        F.col("crew_popularity").alias("diretor_popularity"),
    )


def director_gender(combined: DataFrame) -> DataFrame:
    """Each director credit with name, gender label and the director's own popularity."""
    return director_credits(combined).select("movie_id", "nome_diretor", "diretor_genero", "diretor_popularity")


def movie_countries(combined: DataFrame) -> DataFrame:
    """Film and origin-country pairs, repeats kept, NULL codes dropped."""
    return origin_countries(combined).where(F.col("country_code").isNotNull())


def movie_budgets(combined: DataFrame) -> DataFrame:
    """Rows with a positive budget and a known year, with the parsed release date."""
    parsed = parse_iso_date(F.col("release_date"))
    year = F.coalesce(F.col("release_year"), F.year(parsed))
    return combined.where((F.col("budget") > 0) & year.isNotNull()).select(
        F.col("id").alias("movie_id"),
        "tituloprincipal",
        "titulooriginal",
        year.cast("int").alias("release_year"),
        parsed.alias("release_date"),
        "notamedia",
        "numerovotos",
        F.col("budget").alias("budget_usd"),
        F.col("revenue").alias("revenue_usd"),
    )


def movie_release_years(base: DataFrame) -> DataFrame:
    """Film and release-year pairs from the base view's date keys, one per base row."""
    return base.where(F.col("date_key").isNotNull()).select("movie_id", year_of_key("date_key").alias("release_year"))


PREVIEW_ORDER = ["movie_id", "director_id", "country_code", "date_key", "notamedia", "numerovotos"]


def preview_rating_base(base: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` base rows in a fixed order (distributed top-n, NULLs last)."""
    return base.orderBy(*[F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named movies_raw and api_raw.
# ---------------------------------------------------------------------------


_WITH_COMBINED = f"WITH combined AS ({COMBINE_SOURCES_SQL})"
_SQL_DT = (
    "coalesce(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE), "
    "CASE WHEN release_year IS NOT NULL THEN make_date(release_year, 1, 1) END)"
)
_SQL_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"

DIM_MOVIE_SQL = f"""{_WITH_COMBINED}
SELECT movie_id, tituloprincipal, titulooriginal, tempominutos FROM (
  SELECT id AS movie_id, tituloprincipal, titulooriginal, tempominutos,
         row_number() OVER (PARTITION BY id ORDER BY tituloprincipal ASC NULLS LAST,
                            titulooriginal ASC NULLS LAST, tempominutos ASC NULLS LAST) AS rn
  FROM combined) WHERE rn = 1
"""

DIM_GENERO_SQL = f"""{_WITH_COMBINED}
SELECT DISTINCT id AS movie_id, unnest(generos_csv) AS genero FROM combined
"""

DIM_PAIS_SQL = f"""{_WITH_COMBINED}
SELECT DISTINCT id AS movie_id, unnest(origin_country) AS country_code FROM combined
"""

_CREW_SQL = "SELECT id, notamedia, numerovotos, release_date, release_year, unnest(crew) AS c FROM combined"

DIM_DIRETOR_SQL = f"""{_WITH_COMBINED}
SELECT director_id, nome_diretor, gender, known_for_department FROM (
  SELECT c.id AS director_id, c.name AS nome_diretor, c.gender AS gender, c.known_for_department AS known_for_department,
         row_number() OVER (PARTITION BY c.id ORDER BY c.name ASC NULLS LAST, c.gender ASC NULLS LAST,
                            c.known_for_department ASC NULLS LAST) AS rn
  FROM ({_CREW_SQL}) WHERE c.job = 'Director') WHERE rn = 1
"""

DIM_DATA_SQL = f"""{_WITH_COMBINED}
SELECT dt, {_SQL_KEY.format(d='dt')} AS date_key, CAST(year(dt) AS INTEGER) AS ano, CAST(month(dt) AS INTEGER) AS mes,
       CAST(day(dt) AS INTEGER) AS dia
FROM (SELECT DISTINCT {_SQL_DT} AS dt FROM combined)
"""

FACT_ROWS_SQL = f"""{_WITH_COMBINED}
SELECT id AS movie_id, c.id AS director_id, {_SQL_KEY.format(d=_SQL_DT)} AS date_key, notamedia, numerovotos
FROM ({_CREW_SQL}) WHERE c.job = 'Director'
"""

RATING_BASE_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL}), dm AS ({DIM_MOVIE_SQL}), dd AS ({DIM_DATA_SQL}), dr AS ({DIM_DIRETOR_SQL}),
     dp AS ({DIM_PAIS_SQL})
SELECT f.movie_id, dm.tituloprincipal, dm.titulooriginal, dd.ano AS ano_lancamento, f.notamedia, f.numerovotos,
       f.date_key, f.director_id, dr.nome_diretor, dr.gender AS director_gender, dp.country_code
FROM fact f JOIN dm ON f.movie_id = dm.movie_id JOIN dd ON f.date_key = dd.date_key
LEFT JOIN dr ON f.director_id = dr.director_id LEFT JOIN dp ON f.movie_id = dp.movie_id
"""

_YEARLY = """
SELECT ano_lancamento, CAST(count(DISTINCT movie_id) AS BIGINT) AS qtde_filmes,
       CAST(round(avg(CAST(notamedia AS DECIMAL(30, 12))), 2) AS DOUBLE) AS media_avaliacao,
       CAST(sum(numerovotos) AS BIGINT) AS total_votos
FROM {src} GROUP BY ano_lancamento ORDER BY ano_lancamento
"""

YEARLY_RATINGS_SQL = f"WITH base AS ({RATING_BASE_SQL})" + _YEARLY.format(src="base")

YEARLY_RATINGS_BY_MOVIE_SQL = f"WITH base AS ({RATING_BASE_SQL})" + _YEARLY.format(
    src="(SELECT DISTINCT ano_lancamento, movie_id, notamedia, numerovotos FROM base)"
)

DIRECTOR_GENDER_SQL = f"""{_WITH_COMBINED}
SELECT id AS movie_id, c.name AS nome_diretor,
       CASE WHEN c.gender = 1 THEN 'Mulher' WHEN c.gender = 2 THEN 'Homem' ELSE 'Não informado' END AS diretor_genero,
       c.popularity AS diretor_popularity
FROM ({_CREW_SQL}) WHERE lower(c.job) = 'director'
"""

MOVIE_COUNTRIES_SQL = f"""{_WITH_COMBINED}
SELECT movie_id, country_code FROM (SELECT id AS movie_id, unnest(origin_country) AS country_code FROM combined)
WHERE country_code IS NOT NULL
"""

MOVIE_BUDGETS_SQL = f"""{_WITH_COMBINED}
SELECT id AS movie_id, tituloprincipal, titulooriginal,
       CAST(coalesce(release_year, year(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE))) AS INTEGER) AS release_year,
       CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date, notamedia, numerovotos,
       budget AS budget_usd, revenue AS revenue_usd
FROM combined
WHERE budget > 0 AND coalesce(release_year, year(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE))) IS NOT NULL
"""

MOVIE_RELEASE_YEARS_SQL = f"""WITH base AS ({RATING_BASE_SQL})
SELECT movie_id, CAST(date_key // 10000 AS INTEGER) AS release_year FROM base WHERE date_key IS NOT NULL
"""

PREVIEW_RATING_BASE_SQL = f"""WITH base AS ({RATING_BASE_SQL})
SELECT * FROM base ORDER BY movie_id ASC NULLS LAST, director_id ASC NULLS LAST, country_code ASC NULLS LAST,
         date_key ASC NULLS LAST, notamedia ASC NULLS LAST, numerovotos ASC NULLS LAST LIMIT 10
"""

BUILD_STAR_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in [
        ("dim_movie", DIM_MOVIE_SQL),
        ("dim_genero", DIM_GENERO_SQL),
        ("dim_pais", DIM_PAIS_SQL),
        ("dim_diretor", DIM_DIRETOR_SQL),
        ("dim_data", DIM_DATA_SQL),
        ("fact_movie_rating", FACT_ROWS_SQL),
    ]
)

DIM_MOVIE_IMDB_KEY_SQL = f"""
WITH api AS ({CLEAN_API_TRUSTED_SQL}), mv AS ({CLEAN_MOVIES_TRUSTED_SQL}),
keyed AS (
  SELECT details.imdb_id AS movie_id, 0 AS src, details.title AS tituloprincipal,
         details.original_title AS titulooriginal, details.runtime AS tempominutos
  FROM api WHERE details.imdb_id IS NOT NULL
  UNION ALL
  SELECT id, 1, tituloPrincipal, tituloOriginal, CAST(tempoMinutos AS BIGINT) FROM mv
)
SELECT movie_id, tituloprincipal, titulooriginal, tempominutos FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY src, tituloprincipal ASC NULLS LAST,
         titulooriginal ASC NULLS LAST, tempominutos ASC NULLS LAST) AS rn FROM keyed) WHERE rn = 1
"""

MOVIES_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in [
        ("clean_movies_trusted", CLEAN_MOVIES_TRUSTED_SQL),
        ("clean_api_trusted", CLEAN_API_TRUSTED_SQL),
        ("combine_sources", COMBINE_SOURCES_SQL),
        ("build_star_schema", BUILD_STAR_SCHEMA_SQL),
        ("dim_movie", DIM_MOVIE_SQL),
        ("dim_genero", DIM_GENERO_SQL),
        ("dim_pais", DIM_PAIS_SQL),
        ("dim_diretor", DIM_DIRETOR_SQL),
        ("dim_data", DIM_DATA_SQL),
        ("fact_movie_rating", FACT_ROWS_SQL),
        ("rating_base", RATING_BASE_SQL),
        ("yearly_ratings", YEARLY_RATINGS_SQL),
        ("director_gender", DIRECTOR_GENDER_SQL),
        ("movie_countries", MOVIE_COUNTRIES_SQL),
        ("movie_budgets", MOVIE_BUDGETS_SQL),
        ("movie_release_years", MOVIE_RELEASE_YEARS_SQL),
    ]
)
