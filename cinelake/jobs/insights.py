"""Dashboard and film-credit analysis jobs. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.catalog import _clean as clean_titles
from cinelake.jobs.movies import _written, api_raw, movies_raw, trusted_movies
from cinelake.plans import budgets as bplan
from cinelake.plans import enrichment as eplan
from cinelake.plans import movies as mplan
from cinelake.plans import catalog as cplan
from cinelake.plans import credits as crplan
from cinelake.plans import insights as iplan
from cinelake.plans import star as splan
from cinelake.sources.catalog import publish_tables, query_table
from cinelake.sources.workspace import run_folder


def usable_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable landed API records, exact repeats not yet removed.

    Every analysis here either keeps one record per film (with a
    deterministic tie-break), takes distinct pairs, or takes a maximum, so
    exact repeats cannot change a result; skipping their removal saves a
    full shuffle of the nested records. Jobs that need several tables scan
    the records once for each, since every scan reads only its own fields.
    """
    return mplan.usable_api_records(mplan.conform_api_records(api_raw(spark, tables_dir)))


def films(spark: SparkSession, tables_dir: str, api: DataFrame | None = None) -> DataFrame:
    """The current per-film table: each film's latest usable record."""
    return eplan.latest_per_film(eplan.film_snapshots(api if api is not None else usable_api(spark, tables_dir)))


def combined_api_only(spark: SparkSession, tables_dir: str, api: DataFrame | None = None) -> DataFrame:
    return mplan.api_rows(api if api is not None else usable_api(spark, tables_dir))


def _countries(spark: SparkSession, tables_dir: str, api: DataFrame | None = None) -> DataFrame:
    return splan.dim_pais(combined_api_only(spark, tables_dir, api))


def _director_credits(spark: SparkSession, tables_dir: str, api: DataFrame | None = None) -> DataFrame:
    return splan.director_credits(combined_api_only(spark, tables_dir, api))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.kpi_summary(films(spark, tables_dir))


def rating_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.rating_by_country(films(spark, tables_dir), _countries(spark, tables_dir))


def films_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.films_by_country(_countries(spark, tables_dir))


def volume_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.volume_vs_rating(rating_by_country(spark, tables_dir))


def budget_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.budget_by_year(films(spark, tables_dir))


def rating_by_budget_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.rating_by_budget_band(films(spark, tables_dir))


def budget_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget band of every film, written as Parquet."""
    return _written(spark, bplan.budget_dimension(films(spark, tables_dir)), f"{run_folder(spark, 'budget_dimension')}/refined/dim_budget")


def budget_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.budget_vs_rating(films(spark, tables_dir))


def rating_budget_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.rating_budget_fit(films(spark, tables_dir))


def rating_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How rating goes with budget, release year and women directing, taken together."""
    return iplan.rating_factors(films(spark, tables_dir), _director_credits(spark, tables_dir))


def director_gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.director_gender_share(_director_credits(spark, tables_dir))


def popularity_by_director_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.popularity_by_director_gender(_director_credits(spark, tables_dir), films(spark, tables_dir))


def top_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.top_films(films(spark, tables_dir), 10)


def top_films_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.top_films_per_year(films(spark, tables_dir), 3)


def director_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    api_side = combined_api_only(spark, tables_dir)
    return iplan.director_scorecard(splan.fact_movie_rating(api_side), splan.dim_diretor(api_side), films(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard's seven tables by name and return all their figures, read from them."""
    root = run_folder(spark, "dashboard_refresh")
    inputs = {
        "films": films(spark, tables_dir),
        "countries": _countries(spark, tables_dir),
        "credits": _director_credits(spark, tables_dir).select("diretor_genero", "crew_id").distinct(),
    }
    stored = {name: _written(spark, df, f"{root}/inputs/{name}") for name, df in inputs.items()}
    publish_tables(iplan.dashboard_panels(**stored), f"{root}/panels")
    return query_table(spark, iplan.DASHBOARD_FIGURES)


def approx_films_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.approx_films_by_country(splan.origin_countries(combined_api_only(spark, tables_dir)))


def approx_budget_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.approx_budget_quantiles_by_year(films(spark, tables_dir))


def approx_top_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iplan.approx_top_persons(cplan.cast_tokens(clean_titles(spark, tables_dir)), 20)


def movies_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crplan.movies_cast_failures(movies_raw(spark, tables_dir))


def artist_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crplan.artist_film_counts(trusted_movies(spark, tables_dir))


def artist_profession_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crplan.artist_profession_bridge(mplan.typed_movies(movies_raw(spark, tables_dir)))


def known_for_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mplan.typed_movies(movies_raw(spark, tables_dir))
    films = _written(spark, crplan.film_ids(rows), f"{run_folder(spark, 'known_for_bridge')}/films")
    return crplan.known_for_bridge(rows, films)


def genre_yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crplan.genre_yearly_ratings(mplan.typed_movies(movies_raw(spark, tables_dir)))
