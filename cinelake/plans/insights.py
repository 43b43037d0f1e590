"""Dashboard analyses over the current film table and the star schema.

``films`` is the current per-film table (one row per API film), so no film
is counted twice. Correlations and fits are guarded: they return NULL for
fewer than two rows or a constant column instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import parse_iso_date
from cinelake.operators.aggregates import fit_factors, least_squares, pearson
from cinelake.plans.enrichment import API_LATEST_PER_FILM_SQL
from cinelake.plans.movies import CLEAN_API_TRUSTED_SQL
from cinelake.plans.star import DIM_DIRETOR_SQL, FACT_ROWS_SQL

# Default budget band edges in US dollars: 1, 10, 50 and 100 million.
DEFAULT_BUDGET_EDGES = (1_000_000, 10_000_000, 50_000_000, 100_000_000)


def _millions(x: int) -> str:
    m = x / 1_000_000
    return f"{int(m)}M" if m == int(m) else f"{m:g}M"


def budget_bands(edges=DEFAULT_BUDGET_EDGES) -> list[tuple[int, str, int | None, int | None]]:
    """(number, label, lower bound inclusive, upper bound exclusive) for each band.

    The default edges give '<1M', '1M-10M', '10M-50M', '50M-100M', '>=100M'.
    """
    edges = sorted(edges)
    bands = [(1, f"<{_millions(edges[0])}", None, edges[0])]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:]), start=2):
        bands.append((i, f"{_millions(lo)}-{_millions(hi)}", lo, hi))
    bands.append((len(edges) + 1, f">={_millions(edges[-1])}", edges[-1], None))
    return bands


def kpi_summary(films: DataFrame) -> DataFrame:
    """Film count, mean rating and mean of positive budgets, in one row."""
    return films.agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("notamedia").alias("mean_rating"),
        F.avg(F.when(F.col("budget") > 0, F.col("budget"))).alias("mean_budget"),
    )


def rating_by_country(films: DataFrame, countries: DataFrame, min_films: int = 1) -> DataFrame:
    """Countries ranked by the mean rating of their films (each film once)."""
    # Distinct (film, country) pairs joined to one row per film: each film
    # counts once per country, so a plain count is the distinct film count.
    pairs = countries.select("movie_id", "country_code").distinct().join(films.select("movie_id", "notamedia"), "movie_id")
    out = pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("films"), F.avg("notamedia").alias("mean_rating"))
    return out.where(F.col("films") >= min_films).orderBy(F.col("mean_rating").desc_nulls_last(), F.col("country_code"))


def films_by_country(countries: DataFrame) -> DataFrame:
    """Distinct films per origin country, most first."""
    per = countries.select("country_code", "movie_id").distinct().groupBy("country_code").agg(F.count("movie_id").alias("films"))
    return per.orderBy(F.col("films").desc(), F.col("country_code"))


def volume_vs_rating(by_country: DataFrame) -> DataFrame:
    """Pearson correlation of film count and mean rating across rated countries."""
    rated = by_country.where(F.col("mean_rating").isNotNull())
    return rated.agg(
        F.count(F.lit(1)).alias("countries"),
        pearson(F.col("films").cast("double"), F.col("mean_rating")).alias("correlation"),
    )


def dated_budgets(films: DataFrame) -> DataFrame:
    """Films with a positive budget and an ISO release date, with their release year."""
    parsed = parse_iso_date(F.col("release_date"))
    return films.where((F.col("budget") > 0) & parsed.isNotNull()).withColumn("release_year", F.year(parsed))


def budget_by_year(films: DataFrame) -> DataFrame:
    """Per release year: films with a positive budget, mean and total budget."""
    return (
        dated_budgets(films)
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.avg("budget").alias("mean_budget"),
            F.sum("budget").cast("bigint").alias("total_budget"),
        )
        .orderBy("release_year")
    )


def _band(col: F.Column, part: int, bands) -> F.Column:
    expr = None
    for number, label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= lo)
        if hi is not None:
            cond = cond & (col < hi)
        value = F.lit(number) if part == 0 else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def rating_by_budget_band(films: DataFrame, edges=DEFAULT_BUDGET_EDGES) -> DataFrame:
    """Film count and mean rating per budget band, lower bounds inclusive."""
    bands = budget_bands(edges)
    budgeted = films.where(F.col("budget") > 0)
    banded = budgeted.select(
        _band(F.col("budget"), 0, bands).alias("band_no"), _band(F.col("budget"), 1, bands).alias("band"), "notamedia"
    )
    return (
        banded.groupBy("band_no", "band")
        .agg(F.count(F.lit(1)).alias("films"), F.avg("notamedia").alias("mean_rating"))
        .select(F.col("band_no").cast("int").alias("band_no"), "band", "films", "mean_rating")
        .orderBy("band_no")
    )


def budget_vs_rating(films: DataFrame) -> DataFrame:
    """Pearson correlation of budget and rating across films with both."""
    rows = films.where((F.col("budget") > 0) & F.col("notamedia").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("films"),
        pearson(F.col("budget").cast("double"), F.col("notamedia")).alias("correlation"),
    )


def rating_budget_fit(films: DataFrame) -> DataFrame:
    """Least-squares line of rating against budget in millions, with r^2."""
    rows = films.where((F.col("budget") > 0) & F.col("notamedia").isNotNull())
    x = F.col("budget").cast("double") / F.lit(1_000_000.0)
    slope, intercept, r2 = least_squares(x, F.col("notamedia"))
    return rows.agg(F.count(F.lit(1)).alias("films"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def rating_factors(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Joint fit of rating on budget in millions, years since 2000 and whether a woman directed.

    Always four rows: the intercept and the three factors.
    """
    women = credits.where("diretor_genero = 'Mulher'").select("movie_id", F.lit(1).alias("woman")).distinct()
    rows = dated_budgets(films).where("notamedia is not null").join(women, "movie_id", "left")
    factors = rows.select(
        "notamedia",
        (F.col("budget") / 1_000_000).alias("budget_millions"),
        (F.col("release_year") - 2000).alias("years_since_2000"),
        F.coalesce("woman", F.lit(0)).alias("woman_director"),
    )
    fit = fit_factors(factors, "notamedia", ["budget_millions", "years_since_2000", "woman_director"])
    return fit.select("term", "coefficient", F.col("n").alias("films"), "r2")


def director_gender_share(credits: DataFrame) -> DataFrame:
    """Distinct directors per gender label and the label's share of the total.

    The per-label table holds at most three rows, so the window that sums
    them runs on a tiny input.
    """
    per = credits.select("diretor_genero", "crew_id").distinct().groupBy("diretor_genero").agg(
        F.count("crew_id").alias("directors")
    )
    total = F.sum("directors").over(Window.partitionBy(F.lit(1)))
    return per.select("diretor_genero", "directors", F.try_divide(F.col("directors").cast("double"), total).alias("share"))


def popularity_by_director_gender(credits: DataFrame, films: DataFrame) -> DataFrame:
    """Per gender label: mean popularity of the films (each once) and of the directors.

    A director's popularity under a label is the greatest popularity seen
    for them there; each director counts once per label.
    """
    per_film = (
        credits.select("diretor_genero", "movie_id")
        .distinct()
        .join(films.select("movie_id", F.col("popularity").alias("film_popularity")), "movie_id", "left")
        .groupBy("diretor_genero")
        .agg(F.count("movie_id").alias("films"), F.avg("film_popularity").alias("mean_film_popularity"))
    )
    per_director = (
        credits.where(F.col("crew_id").isNotNull())
        .groupBy("diretor_genero", "crew_id")
        .agg(F.max("diretor_popularity").alias("p"))
        .groupBy("diretor_genero")
        .agg(F.count(F.lit(1)).alias("directors"), F.avg("p").alias("mean_director_popularity"))
    )
    joined = per_film.join(per_director, "diretor_genero", "full")
    return joined.select(
        "diretor_genero",
        F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films"),
        "mean_film_popularity",
        F.coalesce(F.col("directors"), F.lit(0)).cast("bigint").alias("directors"),
        "mean_director_popularity",
    )


def _top_order() -> list[F.Column]:
    return [F.col("notamedia").desc(), F.col("numerovotos").desc_nulls_last(), F.col("movie_id").asc()]


def top_films(films: DataFrame, n: int = 10, where: F.Column | str | None = None, per: str | None = None) -> DataFrame:
    """The ``n`` best films by rating, then votes, then id, optionally filtered or per group.

    Without ``per`` this is a distributed top-n (``orderBy().limit()``); with
    ``per`` a rank filter over a window per group, which Spark plans as a
    group limit applied before the shuffle, so a large group sends at most
    ``n`` rows per task.
    """
    rated = films.where(F.col("notamedia").isNotNull())
    if where is not None:
        rated = rated.where(where)
    cols = ["movie_id", "title", "notamedia", "numerovotos"]
    if per is None:
        best = rated.orderBy(*_top_order()).limit(n)
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*_top_order())))
        return ranked.select(F.col("rank").cast("int"), *cols).orderBy("rank")
    w = Window.partitionBy(per).orderBy(*_top_order())
    ranked = rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(per, F.col("rank").cast("int"), *cols).orderBy(per, "rank")


def top_films_per_year(films: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best films of each release year (films with an ISO release date)."""
    parsed = parse_iso_date(F.col("release_date"))
    dated = films.where(parsed.isNotNull()).withColumn("release_year", F.year(parsed).cast("int"))
    return top_films(dated, n, per="release_year")


def director_scorecard(fact: DataFrame, directors: DataFrame, films: DataFrame) -> DataFrame:
    """Per director: films directed, their mean rating and total votes (each film once)."""
    pairs = fact.where(F.col("director_id").isNotNull()).select("director_id", "movie_id").distinct()
    scored = pairs.join(films.select("movie_id", "notamedia", "numerovotos"), "movie_id", "left")
    per = scored.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("notamedia").alias("mean_rating"),
        F.sum("numerovotos").cast("bigint").alias("total_votes"),
    )
    named = per.join(directors.select("director_id", "nome_diretor"), "director_id", "left")
    return named.select("director_id", "nome_diretor", "films", "mean_rating", "total_votes").orderBy(
        F.col("films").desc(), F.col("director_id")
    )


def approx_films_by_country(countries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct films per country with HyperLogLog++ sketches (mergeable, fixed size)."""
    return countries.groupBy("country_code").agg(F.approx_count_distinct("movie_id", rsd).alias("films"))


def approx_budget_quantiles_by_year(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile budget per release year (bounded-size sketches)."""
    q = F.percentile_approx("budget", [0.5, 0.9], accuracy)
    out = dated_budgets(films).groupBy("release_year").agg(F.count(F.lit(1)).alias("films"), q.alias("q"))
    return out.select(
        F.col("release_year").cast("int"),
        "films",
        F.col("q")[0].cast("bigint").alias("p50_budget"),
        F.col("q")[1].cast("bigint").alias("p90_budget"),
    ).orderBy("release_year")


def approx_top_persons(tokens: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent persons of a token column.

    Counts are combined inside every task before the shuffle and the top
    ``n`` is taken with a distributed top-k, so the reported counts are
    exact (they trivially meet any over-count tolerance).
    """
    counts = tokens.groupBy("person").agg(F.count(F.lit(1)).alias("appearances"))
    return counts.orderBy(F.col("appearances").desc(), F.col("person")).limit(n)


#: The published panels' figures, one row each.
DASHBOARD_FIGURES = """
SELECT 'kpi_summary' AS panel, figure.item, figure.value FROM kpi_summary,
  LATERAL stack(3, 'films', CAST(films AS DOUBLE), 'mean_rating', mean_rating, 'mean_budget', mean_budget) AS figure(item, value)
UNION ALL SELECT 'rating_by_country', country_code, mean_rating FROM rating_by_country
UNION ALL SELECT 'films_by_country', country_code, CAST(films AS DOUBLE) FROM films_by_country
UNION ALL SELECT 'budget_by_year', CAST(release_year AS STRING), mean_budget FROM budget_by_year
UNION ALL SELECT 'rating_by_budget_band', band, mean_rating FROM rating_by_budget_band
UNION ALL SELECT 'director_gender_share', diretor_genero, share FROM director_gender_share
UNION ALL SELECT 'top_films', movie_id, notamedia FROM top_films
"""


def dashboard_panels(films: DataFrame, countries: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's tables by name."""
    return {
        "kpi_summary": kpi_summary(films),
        "rating_by_country": rating_by_country(films, countries),
        "films_by_country": films_by_country(countries),
        "budget_by_year": budget_by_year(films),
        "rating_by_budget_band": rating_by_budget_band(films),
        "director_gender_share": director_gender_share(credits),
        "top_films": top_films(films, 10),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------

_API_ROWS = f"""SELECT CAST(details.id AS VARCHAR) AS id, details.origin_country AS origin_country, credits.crew AS crew
FROM ({CLEAN_API_TRUSTED_SQL})"""
_COUNTRIES = f"SELECT DISTINCT id AS movie_id, unnest(origin_country) AS country_code FROM ({_API_ROWS})"
_CREDITS = f"""SELECT id AS movie_id, c.id AS crew_id,
       CASE WHEN c.gender = 1 THEN 'Mulher' WHEN c.gender = 2 THEN 'Homem' ELSE 'Não informado' END AS diretor_genero,
       c.popularity AS diretor_popularity
FROM (SELECT id, unnest(crew) AS c FROM ({_API_ROWS})) WHERE lower(c.job) = 'director'"""
_DATED = "CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)"

KPI_SUMMARY_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT CAST(count(*) AS BIGINT) AS films, avg(notamedia) AS mean_rating,
       avg(CASE WHEN budget > 0 THEN budget END) AS mean_budget FROM films
"""

RATING_BY_COUNTRY_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL}), countries AS ({_COUNTRIES})
SELECT c.country_code, CAST(count(DISTINCT c.movie_id) AS BIGINT) AS films, avg(f.notamedia) AS mean_rating
FROM countries c JOIN films f ON c.movie_id = f.movie_id GROUP BY c.country_code
ORDER BY mean_rating DESC NULLS LAST, c.country_code
"""

FILMS_BY_COUNTRY_SQL = f"""WITH countries AS ({_COUNTRIES})
SELECT country_code, CAST(count(DISTINCT movie_id) AS BIGINT) AS films FROM countries GROUP BY country_code
ORDER BY films DESC, country_code
"""

VOLUME_VS_RATING_SQL = f"""WITH r AS ({RATING_BY_COUNTRY_SQL})
SELECT CAST(count(*) AS BIGINT) AS countries,
       CASE WHEN count(*) >= 2 AND stddev_samp(films) > 0 AND stddev_samp(mean_rating) > 0
            THEN covar_samp(films, mean_rating) / (stddev_samp(films) * stddev_samp(mean_rating)) END AS correlation
FROM r WHERE mean_rating IS NOT NULL
"""

BUDGET_BY_YEAR_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT CAST(year({_DATED}) AS INTEGER) AS release_year, CAST(count(*) AS BIGINT) AS films, avg(budget) AS mean_budget,
       CAST(sum(budget) AS BIGINT) AS total_budget
FROM films WHERE budget > 0 AND {_DATED} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RATING_BY_BUDGET_BAND_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT band_no, band, CAST(count(*) AS BIGINT) AS films, avg(notamedia) AS mean_rating FROM (
  SELECT CASE WHEN budget < 1000000 THEN 1 WHEN budget < 10000000 THEN 2 WHEN budget < 50000000 THEN 3
              WHEN budget < 100000000 THEN 4 ELSE 5 END AS band_no,
         CASE WHEN budget < 1000000 THEN '<1M' WHEN budget < 10000000 THEN '1M-10M' WHEN budget < 50000000 THEN '10M-50M'
              WHEN budget < 100000000 THEN '50M-100M' ELSE '>=100M' END AS band, notamedia
  FROM films WHERE budget > 0) GROUP BY band_no, band ORDER BY band_no
"""

BUDGET_VS_RATING_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT CAST(count(*) AS BIGINT) AS films,
       CASE WHEN count(*) >= 2 AND stddev_samp(budget) > 0 AND stddev_samp(notamedia) > 0
            THEN covar_samp(budget, notamedia) / (stddev_samp(budget) * stddev_samp(notamedia)) END AS correlation
FROM films WHERE budget > 0 AND notamedia IS NOT NULL
"""

RATING_BUDGET_FIT_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL}),
p AS (SELECT budget / 1000000.0 AS x, notamedia AS y FROM films WHERE budget > 0 AND notamedia IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS films,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN power(covar_samp(x, y), 2) / (var_samp(x) * var_samp(y)) END AS r2
FROM p
"""

DIRECTOR_GENDER_SHARE_SQL = f"""WITH credits AS ({_CREDITS}),
per AS (SELECT diretor_genero, CAST(count(DISTINCT crew_id) AS BIGINT) AS directors FROM credits GROUP BY 1)
SELECT diretor_genero, directors, directors / sum(directors) OVER () AS share FROM per
"""

POPULARITY_BY_DIRECTOR_GENDER_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL}), credits AS ({_CREDITS}),
pf AS (SELECT c.diretor_genero, CAST(count(*) AS BIGINT) AS films, avg(f.popularity) AS mean_film_popularity
       FROM (SELECT DISTINCT diretor_genero, movie_id FROM credits) c LEFT JOIN films f ON c.movie_id = f.movie_id
       GROUP BY 1),
pd AS (SELECT diretor_genero, CAST(count(*) AS BIGINT) AS directors, avg(p) AS mean_director_popularity
       FROM (SELECT diretor_genero, crew_id, max(diretor_popularity) AS p FROM credits WHERE crew_id IS NOT NULL GROUP BY 1, 2)
       GROUP BY 1)
SELECT coalesce(pf.diretor_genero, pd.diretor_genero) AS diretor_genero, coalesce(pf.films, 0) AS films,
       pf.mean_film_popularity, coalesce(pd.directors, 0) AS directors, pd.mean_director_popularity
FROM pf FULL OUTER JOIN pd ON pf.diretor_genero = pd.diretor_genero
"""

_TOP_ORDER_SQL = "notamedia DESC, numerovotos DESC NULLS LAST, movie_id ASC"

TOP_FILMS_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank, movie_id, title, notamedia, numerovotos
FROM films WHERE notamedia IS NOT NULL ORDER BY rank LIMIT 10
"""

TOP_FILMS_PER_YEAR_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL})
SELECT release_year, rank, movie_id, title, notamedia, numerovotos FROM (
  SELECT CAST(year({_DATED}) AS INTEGER) AS release_year,
         CAST(row_number() OVER (PARTITION BY year({_DATED}) ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank,
         movie_id, title, notamedia, numerovotos
  FROM films WHERE notamedia IS NOT NULL AND {_DATED} IS NOT NULL)
WHERE rank <= 3 ORDER BY release_year, rank
"""

DIRECTOR_SCORECARD_SQL = f"""WITH films AS ({API_LATEST_PER_FILM_SQL}), fact AS ({FACT_ROWS_SQL}), dr AS ({DIM_DIRETOR_SQL}),
pairs AS (SELECT DISTINCT director_id, movie_id FROM fact WHERE director_id IS NOT NULL)
SELECT p.director_id, dr.nome_diretor, CAST(count(*) AS BIGINT) AS films, avg(f.notamedia) AS mean_rating,
       CAST(sum(f.numerovotos) AS BIGINT) AS total_votes
FROM pairs p LEFT JOIN films f ON p.movie_id = f.movie_id LEFT JOIN dr ON p.director_id = dr.director_id
GROUP BY p.director_id, dr.nome_diretor ORDER BY films DESC, p.director_id
"""
