"""Movies pipeline, enrichment and dashboard queries: edge rows built here,
reference SQL at sf0.01, and the laws that have no single SQL answer."""

from __future__ import annotations

import os

import pytest

from cinelake.jobs import enrichment as ejobs
from cinelake.jobs import insights as ijobs
from cinelake.jobs import movies as mjobs
from cinelake.plans import credits as crplan
from cinelake.plans import enrichment as eplan
from cinelake.plans import insights as iplan
from cinelake.plans import movies as mplan
from cinelake.plans import star as splan
from cinelake.sources import schemas
from tests.compare import assert_same, duck

N = "\\N"


def movie_row(id_, year, genre, rating, votes, artist):
    return (id_, "T", "T", year, "100", genre, rating, votes, "actor", "p", artist, N, N, "actor", "tt9")


# Invented film-credit rows: repeats, a padded near copy, untrimmed genre
# tokens, a sentinel year, a threshold miss and an all-sentinel line.
EDGE_MOVIES = [
    movie_row("tt1", "2000", "Drama,Romance", "6.0", "101", "Ann"),
    movie_row("tt1", "2000", "Drama,Romance", "6.0", "101", "Ann"),
    movie_row("tt1", "2000", "Drama,Romance", "6.0", "101", " Ann"),
    movie_row("tt2", "2020", "Comedy, romance", "8.0", "500", "Bo"),
    movie_row("tt3", "2010", "Romance", "7.0", "100", "Cy"),
    movie_row("tt4", N, "Romance", "9.0", "900", "Di"),
    movie_row("tt5", "2010", N, "9.0", "900", "Ed"),
    movie_row("tt6", "2010", "Romance", "5.9", "900", "Fay"),
    movie_row("tt7", "2015", "Romance", "7.5", "300", "Gil"),
    tuple([N] * 15),
]


@pytest.fixture(scope="module")
def edge_movies(spark):
    return spark.createDataFrame(EDGE_MOVIES, schemas.MOVIES_RAW)


def test_candidates_on_edge_rows(edge_movies):
    got = sorted(r["id"] for r in eplan.select_candidates(edge_movies).collect())
    assert got == ["tt1", "tt2", "tt7"]


def test_trusted_keeps_near_copies_and_untrimmed_tokens(edge_movies):
    trusted = mplan.clean_movies_trusted(edge_movies)
    assert trusted.count() == 8
    tt1 = trusted.where("id = 'tt1'").collect()
    assert len(tt1) == 2 and {r["nomeArtista"] for r in tt1} == {"Ann"}
    tt2 = trusted.where("id = 'tt2'").first()
    assert tt2["genero"] == ["comedy", " romance"]
    assert trusted.where("id = 'tt4'").first()["anoLancamento"] is None


def test_combined_keeps_both_id_spaces(spark, tables_small):
    api = mjobs.trusted_api(spark, tables_small)
    movies = mjobs.trusted_movies(spark, tables_small)
    comb = mplan.combine_sources(api, movies)
    assert comb.columns == mplan.COMBINED_COLUMNS
    assert comb.count() == api.count() + movies.count()


MOVIE_ORACLES = {
    "clean_movies_trusted": (mjobs.clean_movies_trusted, mplan.CLEAN_MOVIES_TRUSTED_SQL),
    "clean_api_trusted": (mjobs.clean_api_trusted, mplan.CLEAN_API_TRUSTED_SQL),
    "combine_sources": (mjobs.combine_sources, mplan.COMBINE_SOURCES_SQL),
    "dim_movie": (mjobs.dim_movie, splan.DIM_MOVIE_SQL),
    "dim_genero": (mjobs.dim_genero, splan.DIM_GENERO_SQL),
    "dim_pais": (mjobs.dim_pais, splan.DIM_PAIS_SQL),
    "dim_diretor": (mjobs.dim_diretor, splan.DIM_DIRETOR_SQL),
    "dim_data": (mjobs.dim_data, splan.DIM_DATA_SQL),
    "rating_base": (mjobs.rating_base, splan.RATING_BASE_SQL),
    "yearly_ratings": (mjobs.yearly_ratings, splan.YEARLY_RATINGS_SQL),
    "yearly_ratings_by_movie": (mjobs.yearly_ratings_by_movie, splan.YEARLY_RATINGS_BY_MOVIE_SQL),
    "director_gender": (mjobs.director_gender, splan.DIRECTOR_GENDER_SQL),
    "movie_countries": (mjobs.movie_countries, splan.MOVIE_COUNTRIES_SQL),
    "movie_budgets": (mjobs.movie_budgets, splan.MOVIE_BUDGETS_SQL),
    "movie_release_years": (mjobs.movie_release_years, splan.MOVIE_RELEASE_YEARS_SQL),
    "preview_rating_base": (mjobs.preview_rating_base, splan.PREVIEW_RATING_BASE_SQL),
    "resolve_imdb_ids": (ejobs.resolve_imdb_ids, eplan.RESOLVE_IMDB_IDS_SQL),
    "enrich_candidates": (ejobs.enrich_candidates, eplan.ENRICH_CANDIDATES_SQL),
    "pending_enrichment_ids": (ejobs.pending_enrichment_ids, eplan.PENDING_ENRICHMENT_IDS_SQL),
    "api_latest_per_film": (ejobs.api_latest_per_film, eplan.API_LATEST_PER_FILM_SQL),
    "api_error_summary": (ejobs.api_error_summary, eplan.API_ERROR_SUMMARY_SQL),
    "api_snapshot_drift": (ejobs.api_snapshot_drift, eplan.API_SNAPSHOT_DRIFT_SQL),
    "api_daily_partitions": (ejobs.api_daily_partitions, eplan.API_DAILY_PARTITIONS_SQL),
    "kpi_summary": (ijobs.kpi_summary, iplan.KPI_SUMMARY_SQL),
    "rating_by_country": (ijobs.rating_by_country, iplan.RATING_BY_COUNTRY_SQL),
    "films_by_country": (ijobs.films_by_country, iplan.FILMS_BY_COUNTRY_SQL),
    "volume_vs_rating": (ijobs.volume_vs_rating, iplan.VOLUME_VS_RATING_SQL),
    "budget_by_year": (ijobs.budget_by_year, iplan.BUDGET_BY_YEAR_SQL),
    "rating_by_budget_band": (ijobs.rating_by_budget_band, iplan.RATING_BY_BUDGET_BAND_SQL),
    "budget_vs_rating": (ijobs.budget_vs_rating, iplan.BUDGET_VS_RATING_SQL),
    "rating_budget_fit": (ijobs.rating_budget_fit, iplan.RATING_BUDGET_FIT_SQL),
    "director_gender_share": (ijobs.director_gender_share, iplan.DIRECTOR_GENDER_SHARE_SQL),
    "popularity_by_director_gender": (ijobs.popularity_by_director_gender, iplan.POPULARITY_BY_DIRECTOR_GENDER_SQL),
    "top_films": (ijobs.top_films, iplan.TOP_FILMS_SQL),
    "top_films_per_year": (ijobs.top_films_per_year, iplan.TOP_FILMS_PER_YEAR_SQL),
    "director_scorecard": (ijobs.director_scorecard, iplan.DIRECTOR_SCORECARD_SQL),
    "movies_cast_failures": (ijobs.movies_cast_failures, crplan.MOVIES_CAST_FAILURES_SQL),
    "artist_film_counts": (ijobs.artist_film_counts, crplan.ARTIST_FILM_COUNTS_SQL),
    "artist_profession_bridge": (ijobs.artist_profession_bridge, crplan.ARTIST_PROFESSION_BRIDGE_SQL),
    "known_for_bridge": (ijobs.known_for_bridge, crplan.KNOWN_FOR_BRIDGE_SQL),
    "genre_yearly_ratings": (ijobs.genre_yearly_ratings, crplan.GENRE_YEARLY_RATINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(MOVIE_ORACLES))
def test_movies_match_reference_sql(spark, tables_mid, name):
    fn, sql = MOVIE_ORACLES[name]
    assert_same(fn(spark, tables_mid), duck(tables_mid), sql)


def test_fact_ids_unique_and_rows_match(spark, tables_mid):
    fact = mjobs.fact_movie_rating(spark, tables_mid)
    assert fact.select("fact_id").distinct().count() == fact.count()
    assert_same(fact.drop("fact_id"), duck(tables_mid), splan.FACT_ROWS_SQL)


def test_dimension_keys_unique(spark, tables_small):
    comb = mjobs.combined(spark, tables_small)
    for name, key in [("dim_movie", "movie_id"), ("dim_diretor", "director_id"), ("dim_data", "date_key")]:
        df = getattr(splan, name)(comb)
        assert df.select(key).distinct().count() == df.count(), name


def test_star_schema_sizes_match_queries(spark, tables_small):
    sizes = {r["table_name"]: r["rows"] for r in mjobs.build_star_schema(spark, tables_small).collect()}
    assert set(sizes) == set(mjobs.STAR_TABLES)
    assert sizes["dim_movie"] == mjobs.dim_movie(spark, tables_small).count()
    assert sizes["fact_movie_rating"] == mjobs.fact_movie_rating(spark, tables_small).count()


def test_movies_refresh_rerun_gives_same_sizes(spark, tables_small, scratch_dir):
    raw = mjobs.movies_raw(spark, tables_small)
    api = spark.read.parquet(os.path.join(tables_small, "api_raw.parquet"))
    first = {r["dataset"]: r["rows"] for r in mjobs.refresh_movies(spark, raw, api, scratch_dir).collect()}
    second = {r["dataset"]: r["rows"] for r in mjobs.refresh_movies(spark, raw, api, scratch_dir).collect()}
    assert first == second
    assert first["combine_sources"] == first["clean_movies_trusted"] + first["clean_api_trusted"]
    assert first["build_star_schema"] == 6
    assert spark.table("yearly_ratings").count() == first["yearly_ratings"]


def test_imdb_keyed_dimension_prefers_api_rows(spark, tables_small):
    dim = mjobs.dim_movie_imdb_key(spark, tables_small)
    assert dim.select("movie_id").distinct().count() == dim.count()
    api = mjobs.trusted_api(spark, tables_small).where("details.imdb_id IS NOT NULL")
    one = api.select("details.imdb_id", "details.title").first()
    titles = {r["tituloprincipal"] for r in dim.where(dim.movie_id == one["imdb_id"]).collect()}
    best = sorted(r["title"] for r in api.where(api.details.imdb_id == one["imdb_id"]).select("details.title").collect() if r["title"] is not None)
    assert titles == {best[0]} if best else True


def test_enrichment_keeps_every_candidate_once(spark, tables_mid):
    summary = ejobs.enrich_candidates(spark, tables_mid)
    cands = ejobs.candidates(spark, tables_mid)
    assert summary.count() == cands.count() == summary.select("id").distinct().count()
    unresolved = summary.where("tmdb_id IS NULL")
    assert unresolved.where("details_erro <> 'TMDB_ID_not_found'").count() == 0


def test_json_batches_laws(spark, tables_mid):
    out = ejobs.api_json_batches(spark, tables_mid)
    n = out.count()
    per = {r["batch"]: r["count"] for r in out.groupBy("batch").count().collect()}
    last = -(-n // ejobs.BATCH_SIZE)
    assert sorted(per) == list(range(1, last + 1))
    assert all(c <= ejobs.BATCH_SIZE for c in per.values())
    assert all(per[b] == ejobs.BATCH_SIZE for b in per if b != last)
    raw = spark.read.parquet(os.path.join(tables_mid, "api_raw.parquet")).select("id", "tmdb_id", "dt")
    assert sorted(map(tuple, out.select("id", "tmdb_id", "dt").collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_approximate_queries_within_tolerance(spark, tables_mid):
    exact = {r["country_code"]: r["films"] for r in ijobs.films_by_country(spark, tables_mid).collect()}
    approx = {r["country_code"]: r["films"] for r in ijobs.approx_films_by_country(spark, tables_mid).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[c] - exact[c]) <= max(2, 0.05 * exact[c]) for c in exact)
    top = ijobs.approx_top_cast(spark, tables_mid).collect()
    assert len(top) <= 20
    films = ijobs.films(spark, tables_mid)
    for r in ijobs.approx_budget_quantiles_by_year(spark, tables_mid).collect():
        budgets = sorted(
            x["budget"] for x in iplan.dated_budgets(films).where(f"release_year = {r['release_year']}").collect()
        )
        n = len(budgets)
        assert r["films"] == n
        tol = max(1, 0.01 * n)
        for value, p in ((r["p50_budget"], 0.5), (r["p90_budget"], 0.9)):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, b in enumerate(budgets) if b == value]
            assert any(abs(k - max(target, 1)) <= tol for k in ranks)
