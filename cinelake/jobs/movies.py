"""Movies jobs: trusted zones, the combined table, the star schema and the views.

Each function takes (spark, tables_dir). Jobs that must write do so under a
fresh run folder of the shared workspace and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.quality import check_columns
from cinelake.plans import movies as mplan
from cinelake.plans import star as splan
from cinelake.sources import schemas
from cinelake.sources.catalog import create_view, load_table, table_path
from cinelake.sources.files import write_dated_partition, write_parquet, write_parquet_counted
from cinelake.sources.records import read_delimited_quoted, read_json_any_layout
from cinelake.sources.workspace import run_folder

log = logging.getLogger("cinelake.movies")

STAR_TABLES = ["dim_movie", "dim_genero", "dim_pais", "dim_diretor", "dim_data", "fact_movie_rating"]
VIEWS = ["rating_base", "yearly_ratings", "director_gender", "movie_countries", "movie_budgets", "movie_release_years"]


def movies_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw film-credit rows (all text)."""
    return load_table(spark, tables_dir, "movies_raw")


def api_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API records, read with the explicit nested schema."""
    return spark.read.schema(schemas.API_RECORD).parquet(table_path(tables_dir, "api_raw"))


def trusted_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mplan.clean_movies_trusted(movies_raw(spark, tables_dir))


def trusted_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mplan.clean_api_trusted(api_raw(spark, tables_dir))


def combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column combined table, as a lazy plan."""
    return mplan.combine_sources(trusted_api(spark, tables_dir), trusted_movies(spark, tables_dir))


def combined_api_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API rows of the combined table.

    Film-credit rows carry no crew, origin countries or budget, so plans
    that only read those columns give the same result from this side alone
    and skip the film-credit scan and its deduplication.
    """
    return mplan.api_rows(trusted_api(spark, tables_dir))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


def clean_movies_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trusted film-credit rows, written as Parquet and read back."""
    path = f"{run_folder(spark, 'clean_movies_trusted')}/trusted/movies"
    return _written(spark, trusted_movies(spark, tables_dir), path)


def clean_api_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, distinct API records, written to a store partitioned by load day."""
    path = f"{run_folder(spark, 'clean_api_trusted')}/trusted/api"
    write_dated_partition(trusted_api(spark, tables_dir), path, cluster=True)
    back = spark.read.schema(schemas.API_RECORD).parquet(path)
    return back.select(*[f.name for f in schemas.API_RECORD.fields])


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined table, written as Snappy Parquet and read back."""
    path = f"{run_folder(spark, 'combine_sources')}/combined"
    return _written(spark, combined(spark, tables_dir), path)

def refresh_from_files(spark: SparkSession, movies_path: str, api_path: str, root: str) -> DataFrame:
    """Build the trusted and combined tables below ``root`` from landed files, and return the combined one.

    ``movies_path`` holds delimited film credits, ``api_path`` JSON records in
    folders by load day, in any mix of layouts. A rerun replaces the outputs.
    """
    movies = _written(spark, mplan.clean_movies_trusted(read_delimited_quoted(spark, movies_path)), f"{root}/trusted/movies")
    write_dated_partition(mplan.clean_api_trusted(read_json_any_layout(spark, api_path, schemas.API_RECORD)), f"{root}/trusted/api", cluster=True)
    api = spark.read.schema(schemas.API_RECORD).parquet(f"{root}/trusted/api")
    return _written(spark, mplan.combine_sources(api, movies), f"{root}/combined")


def _star_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name == "fact_movie_rating":
        source = combined_api_only(spark, tables_dir)
    elif name in ("dim_pais", "dim_diretor"):  # repeated records can't change these, nor can they change the genres
        source = mplan.api_rows(mplan.usable_api_records(api_raw(spark, tables_dir)))
    elif name == "dim_genero":
        source = mplan.csv_rows(mplan.typed_movies(movies_raw(spark, tables_dir)))
    else:
        source = combined(spark, tables_dir)
    plan_fn = getattr(splan, name)
    return _written(spark, plan_fn(source), f"{run_folder(spark, name)}/refined/{name}")


def dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film dimension, written as Parquet."""
    return _star_table(spark, tables_dir, "dim_movie")


def dim_genero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-genre bridge, written as Parquet."""
    return _star_table(spark, tables_dir, "dim_genero")


def dim_pais(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-country bridge, written as Parquet."""
    return _star_table(spark, tables_dir, "dim_pais")


def dim_diretor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director dimension, written as Parquet."""
    return _star_table(spark, tables_dir, "dim_diretor")


def dim_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension, written as Parquet."""
    return _star_table(spark, tables_dir, "dim_data")


def fact_movie_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating fact, written as Parquet."""
    return _star_table(spark, tables_dir, "fact_movie_rating")


def write_star_schema(spark: SparkSession, combined_df: DataFrame, refined_root: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the six star tables under one refined root.

    Returns readers of the written tables and their row counts, observed
    during the writes.
    """
    readers, counts = {}, {}
    for name, df in splan.star_schema(combined_df).items():
        path = f"{refined_root}/{name}"
        counts[name] = write_parquet_counted(df, path)
        readers[name] = spark.read.parquet(path)
    return readers, counts


def _count_rows(spark: SparkSession, counts: dict[str, int], key: str) -> DataFrame:
    # One row per written table: a fixed, small report.
    return spark.createDataFrame(list(counts.items()), f"{key} string, rows bigint")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the combined table once, then the six star tables from it; report their sizes."""
    root = run_folder(spark, "build_star_schema")
    comb = _written(spark, combined(spark, tables_dir), f"{root}/combined")
    _, counts = write_star_schema(spark, comb, f"{root}/refined")
    return _count_rows(spark, counts, "table_name")


def _sizes(spark: SparkSession, tables: dict[str, DataFrame], key: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(key), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_movie_imdb_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film dimension keyed by IMDb id."""
    return splan.dim_movie_imdb_key(combined_api_only(spark, tables_dir), mplan.csv_rows(trusted_movies(spark, tables_dir)))


def combined_zone(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write the combined table once under ``root`` and return a reader of it.

    Every star table and view reads the combined rows; building them from
    one written copy computes the two deduplications once instead of once
    per table, and cuts the lineage for recovery.
    """
    return _written(spark, combined(spark, tables_dir), f"{root}/combined")


def _base(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The base view over stored star tables, built from the API records and the few
    film-credit rows that can share an API id; see :func:`splan.rating_star`."""
    root, used = run_folder(spark, job), splan.RATING_SOURCE_COLUMNS
    api = _written(spark, combined_api_only(spark, tables_dir).select(*used), f"{root}/api")
    csv_side = mplan.csv_rows(mplan.typed_movies(splan.may_join_api_ids(movies_raw(spark, tables_dir)))).select(*used)
    star = splan.rating_star(api, csv_side)
    return splan.rating_base({name: _written(spark, df, f"{root}/refined/{name}") for name, df in star.items()})


def rating_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base rating view, defined by name."""
    return create_view(_base(spark, tables_dir, "rating_base"), "rating_base")


def yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year ratings over the base view (join-inflated), defined by name."""
    return create_view(splan.yearly_ratings(_base(spark, tables_dir, "yearly_ratings")), "yearly_ratings")


def yearly_ratings_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year ratings with each film version counted once."""
    return splan.yearly_ratings_by_movie(_base(spark, tables_dir, "yearly_ratings_by_movie"))


def director_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director credits with gender label, defined by name."""
    return create_view(splan.director_gender(combined_api_only(spark, tables_dir)), "director_gender")


def movie_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film and origin-country pairs, defined by name."""
    return create_view(splan.movie_countries(combined_api_only(spark, tables_dir)), "movie_countries")


def movie_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a positive budget and known year, defined by name."""
    return create_view(splan.movie_budgets(combined_api_only(spark, tables_dir)), "movie_budgets")


def movie_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film and release-year pairs from the base view, defined by name."""
    return create_view(splan.movie_release_years(_base(spark, tables_dir, "movie_release_years")), "movie_release_years")


def preview_rating_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten base rows in a fixed order."""
    return splan.preview_rating_base(_base(spark, tables_dir, "preview_rating_base"))


def refresh_movies(spark: SparkSession, movies_raw_df: DataFrame, api_raw_df: DataFrame, root: str) -> DataFrame:
    """The whole movies job: trusted, combined and refined zones plus the views.

    Each zone is written once and the next zone reads it back, which cuts
    the lineage and avoids recomputing deduplications. Every write replaces
    its previous output under ``root``, so a rerun leaves no duplicates.
    Returns one row per produced dataset with its row count.
    """
    check_columns(movies_raw_df, schemas.MOVIES_RAW_COLUMNS[:1] + ["genero", "notaMedia"], "movies_raw")
    check_columns(api_raw_df, ["id", "details", "credits"], "api_raw")
    tables: dict[str, DataFrame] = {}

    movies_path, api_path = f"{root}/trusted/movies", f"{root}/trusted/api"
    write_parquet(mplan.clean_movies_trusted(movies_raw_df), movies_path)
    write_dated_partition(mplan.clean_api_trusted(mplan.conform_api_records(api_raw_df)), api_path, cluster=True)
    tables["clean_movies_trusted"] = spark.read.parquet(movies_path)
    tables["clean_api_trusted"] = spark.read.schema(schemas.API_RECORD).parquet(api_path)

    comb = _written(
        spark,
        mplan.combine_sources(tables["clean_api_trusted"], tables["clean_movies_trusted"]),
        f"{root}/combined",
    )
    tables["combine_sources"] = comb
    star, star_counts = write_star_schema(spark, comb, f"{root}/refined")
    tables["build_star_schema"] = _count_rows(spark, star_counts, "table_name")
    tables.update(star)

    base = create_view(_written(spark, splan.rating_base(star), f"{root}/refined/rating_base"), "rating_base")
    tables["rating_base"] = base
    tables["yearly_ratings"] = create_view(splan.yearly_ratings(base), "yearly_ratings")
    tables["director_gender"] = create_view(splan.director_gender(comb), "director_gender")
    tables["movie_countries"] = create_view(splan.movie_countries(comb), "movie_countries")
    tables["movie_budgets"] = create_view(splan.movie_budgets(comb), "movie_budgets")
    tables["movie_release_years"] = create_view(splan.movie_release_years(base), "movie_release_years")

    # One row per dataset: a fixed, small report.
    sizes = _sizes(spark, tables, "dataset").collect()
    for row in sizes:
        log.info("%s: %d rows", row["dataset"], row["rows"])
    return spark.createDataFrame([(r["dataset"], r["rows"]) for r in sizes], "dataset string, rows bigint")


def movies_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole movies job into a fresh run folder."""
    return refresh_movies(
        spark, movies_raw(spark, tables_dir), load_table(spark, tables_dir, "api_raw"), run_folder(spark, "movies_refresh")
    )
