"""Jobs on films across both sources. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.catalog import _clean as clean_titles
from cinelake.jobs.insights import films, usable_api
from cinelake.jobs.movies import movies_raw
from cinelake.plans import enrichment as eplan
from cinelake.plans import films as fplan
from cinelake.plans import movies as mplan
from cinelake.plans import star as splan


def film_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's rating, votes and popularity with the period they held."""
    return fplan.rating_history(eplan.film_snapshots(usable_api(spark, tables_dir)))


def film_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's film table: figures, ids, genres, countries and directors of each film.

    Every part scans the stored records for its own columns.
    """
    api = usable_api(spark, tables_dir)
    combined = mplan.api_rows(api)
    return fplan.film_profiles(
        films(spark, tables_dir, api),
        api.select(F.col("details.id").cast("string").alias("movie_id"), F.col("id").alias("imdb_id")),
        mplan.typed_movies(movies_raw(spark, tables_dir)),
        splan.dim_pais(combined),
        splan.director_gender(combined),
    )


def catalog_film_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog films with the rating and votes of their match in the credit file."""
    return fplan.catalog_film_ratings(clean_titles(spark, tables_dir), mplan.typed_movies(movies_raw(spark, tables_dir)))


def film_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the API and the credit file disagree about a film, which points to wrongly resolved ids."""
    return fplan.source_conflicts(usable_api(spark, tables_dir), mplan.typed_movies(movies_raw(spark, tables_dir)))
