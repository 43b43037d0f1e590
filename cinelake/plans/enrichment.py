"""Selecting films to enrich, resolving their API ids, assembling API records
from stored responses, and keeping the current record of each film.

Every step is a join or an aggregate over stored response tables; no call
leaves the cluster. A missing response is treated as HTTP 404.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.labels import first_element
from cinelake.functions.text import text_to_double
from cinelake.operators.cleaning import q
from cinelake.operators.relational import dedupe_by_key
from cinelake.plans.movies import CLEAN_API_TRUSTED_SQL, sql_decimal, usable_api_records
from cinelake.sources import schemas

ENDPOINTS = ["details", "credits", "keywords"]
# Error value landed in details.erro for an id with no API match.
UNRESOLVED = "TMDB_ID_not_found"
MISSING_STATUS = "404"
CANDIDATE_COLUMNS = ["id", "genero", "anoLancamento", "numeroVotos", "notaMedia"]


def select_candidates(
    movies_text: DataFrame,
    genre: str = "romance",
    years: tuple[int, int] = (2000, 2020),
    votes_above: float = 100,
    min_rating: float = 6,
) -> DataFrame:
    """Distinct film ids worth enriching, from the raw all-text film-credit rows.

    A row qualifies when its genre text contains ``genre`` in any case, and
    its year, vote and rating text read as finite numbers inside the bounds;
    text that is not a number fails every test. Ids are kept exactly as read.
    """
    year = text_to_double(q("anoLancamento"))
    votes = text_to_double(q("numeroVotos"))
    rating = text_to_double(q("notaMedia"))
    cond = (
        F.lower(q("genero")).contains(genre.lower())
        & year.between(years[0], years[1])
        & (votes > votes_above)
        & (rating >= min_rating)
    )
    return movies_text.where(cond & q("id").isNotNull()).select("id").distinct()


def resolve_ids(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map each candidate id to the first API film id of its lookup response.

    Unresolved (NULL) when there is no lookup row, the status is not 200,
    the result list is NULL or empty, or the first id is NULL or 0.
    """
    first_id = first_element(F.col("movie_results")).getField("id")
    resolved = F.when((F.col("http_status") == 200) & first_id.isNotNull() & (first_id != 0), first_id)
    lk = lookup.select(F.col("imdb_id").alias("id"), resolved.cast("bigint").alias("tmdb_id"))
    return candidates.join(lk, "id", "left").select("id", "tmdb_id")


def _endpoint_responses(responses: DataFrame) -> DataFrame:
    """One row per API film, its id as text, with the (status, body) of each endpoint, pivoted."""
    cells = [
        F.max(F.when(F.col("endpoint") == e, F.struct(F.col("http_status").alias("status"), F.col("body").alias("body")))).alias(e)
        for e in ENDPOINTS
    ]
    return responses.groupBy(F.col("tmdb_id").cast("string").alias("film")).agg(*cells)


def _endpoint_struct(resp: Column, body_schema, record_schema, resolved: Column, unresolved_erro: Column | None) -> Column:
    """The landed form of one endpoint: the parsed body with ``erro`` NULL on
    status 200, else only ``erro`` set to the status text (404 when absent)."""
    status = resp.getField("status")
    parsed = F.from_json(resp.getField("body"), body_schema)
    fields = [f.name for f in record_schema.fields if f.name != "erro"]
    ok = status == 200
    erro = F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(status.cast("string"), F.lit(MISSING_STATUS)))
    if unresolved_erro is not None:
        erro = F.when(resolved, erro).otherwise(unresolved_erro)
    else:
        erro = F.when(resolved, erro)
    values = [F.when(resolved & ok, parsed.getField(n)).alias(n) for n in fields]
    return F.struct(erro.alias("erro"), *values).cast(record_schema)


def enrich_records(resolved: DataFrame, responses: DataFrame, run_date: str | None = None) -> DataFrame:
    """One API record per resolved candidate, each endpoint kept or failed alone.

    Unresolved ids get ``details.erro = 'TMDB_ID_not_found'`` and NULL
    credits and keywords. No candidate is lost or repeated. ``resolved`` is
    read twice, so it should be a stored table.
    """
    asked = resolved.where(F.col("tmdb_id").isNotNull()).select("tmdb_id")
    per_film = _endpoint_responses(responses.join(asked, "tmdb_id", "left_semi"))
    # Unresolved ids get keys of their own that no response has; as NULLs they would all meet in one task.
    film = F.coalesce(F.col("tmdb_id").cast("string"), F.concat(F.lit("unresolved "), F.col("id")))
    joined = resolved.withColumn("film", film).join(per_film, "film", "left")
    is_resolved = F.col("tmdb_id").isNotNull()
    details = _endpoint_struct(F.col("details"), schemas.DETAILS_BODY, schemas.DETAILS, is_resolved, F.lit(UNRESOLVED))
    credits = _endpoint_struct(F.col("credits"), schemas.CREDITS_BODY, schemas.CREDITS, is_resolved, None)
    keywords = _endpoint_struct(F.col("keywords"), schemas.KEYWORDS_BODY, schemas.KEYWORDS, is_resolved, None)
    dt = F.lit(run_date).cast("date") if run_date else F.current_date()
    stamp = F.date_format(dt, "yyyy_MM_dd")
    return joined.select(
        "id",
        "tmdb_id",
        details.alias("details"),
        credits.alias("credits"),
        keywords.alias("keywords"),
        dt.alias("dt"),
        F.concat(F.lit("romance_"), stamp, F.lit(".json")).alias("source_file"),
    )


def enrichment_summary(records: DataFrame) -> DataFrame:
    """Flat view of enriched records: endpoint errors, film id, title and crew size."""
    crew = F.col("credits.crew")
    credits_ok = F.col("credits.erro").isNull() & F.col("tmdb_id").isNotNull()
    n_crew = F.when(credits_ok, F.when(crew.isNotNull(), F.size(crew)).otherwise(F.lit(0)))
    return records.select(
        "id",
        "tmdb_id",
        F.col("details.erro").alias("details_erro"),
        F.col("credits.erro").alias("credits_erro"),
        F.col("keywords.erro").alias("keywords_erro"),
        F.col("details.id").alias("details_id"),
        F.col("details.title").alias("title"),
        n_crew.cast("int").alias("n_crew"),
    )


def pending_ids(candidates: DataFrame, api_raw: DataFrame) -> DataFrame:
    """Candidates with no usable landed record yet (failed or never landed)."""
    done = usable_api_records(api_raw).select("id")
    return candidates.join(done, "id", "left_anti")


LATEST_COLUMNS = [
    "movie_id",
    "imdb_id",
    "tmdb_id",
    "dt",
    "title",
    "release_date",
    "notamedia",
    "numerovotos",
    "budget",
    "revenue",
    "popularity",
    "origin_country",
]

LATEST_ORDER = ["dt", "numerovotos", "notamedia", "popularity"]


def film_snapshots(api_trusted: DataFrame) -> DataFrame:
    """Trusted API records as flat per-film snapshots."""
    d = "details"
    return api_trusted.select(
        F.col(f"{d}.id").cast("string").alias("movie_id"),
        F.col("id").alias("imdb_id"),
        "tmdb_id",
        "dt",
        F.col(f"{d}.title").alias("title"),
        F.col(f"{d}.release_date").alias("release_date"),
        F.col(f"{d}.vote_average").alias("notamedia"),
        F.col(f"{d}.vote_count").alias("numerovotos"),
        F.col(f"{d}.budget").alias("budget"),
        F.col(f"{d}.revenue").alias("revenue"),
        F.col(f"{d}.popularity").alias("popularity"),
        F.col(f"{d}.origin_country").alias("origin_country"),
    )


def latest_per_film(snapshots: DataFrame) -> DataFrame:
    """Each film's latest snapshot: greatest dt, then votes, rating, popularity (NULLs lowest)."""
    return dedupe_by_key(snapshots.select(*LATEST_COLUMNS), ["movie_id"], LATEST_ORDER, descending=True)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert snapshots into a current per-film table.

    A newer snapshot replaces the current row; an older one never does.
    Merging the same updates twice changes nothing.
    """
    rows = updates.select(*LATEST_COLUMNS) if current is None else current.select(*LATEST_COLUMNS).unionByName(updates.select(*LATEST_COLUMNS))
    return latest_per_film(rows)


def snapshot_drift(snapshots: DataFrame) -> DataFrame:
    """Per film, how votes and popularity moved from its first to its latest snapshot.

    The first snapshot is the earliest load day (then fewest votes, lowest
    popularity); the latest follows the current-table rule. Both are picked
    by grouped ``min``/``max`` of ordering structs, combined on the map side.
    """
    first = F.min(
        F.struct(
            F.col("dt").isNull().alias("_n0"), F.col("dt").alias("dt"),
            F.col("numerovotos").isNull().alias("_n1"), F.col("numerovotos").alias("votes"),
            F.col("popularity").isNull().alias("_n2"), F.col("popularity").alias("popularity"),
        )
    )
    last = F.max(
        F.struct(
            *[x for i, c in enumerate(LATEST_ORDER) for x in (F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(c))]
        )
    )
    per = snapshots.groupBy("movie_id").agg(
        first.alias("f"), last.alias("l"), F.count_distinct("dt").alias("days")
    )
    return per.select(
        "movie_id",
        F.col("f.dt").alias("first_dt"),
        F.col("l.dt").alias("latest_dt"),
        F.col("days").cast("int").alias("days"),
        (F.col("l.numerovotos") - F.col("f.votes")).alias("vote_change"),
        (F.col("l.popularity") - F.col("f.popularity")).alias("popularity_change"),
    )


def api_error_summary(api_raw: DataFrame) -> DataFrame:
    """Landed records per (endpoint, error value), over distinct records."""
    distinct = api_raw.dropDuplicates()
    errors = distinct.select(
        F.explode(
            F.array(*[F.struct(F.lit(e).alias("endpoint"), F.col(f"{e}.erro").alias("erro")) for e in ENDPOINTS])
        ).alias("e")
    ).select("e.endpoint", "e.erro")
    failed = errors.where(F.col("erro").isNotNull() & (F.col("erro") != ""))
    return failed.groupBy("endpoint", "erro").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------


CANDIDATES_SQL = f"""
SELECT DISTINCT id FROM movies_raw
WHERE contains(lower(genero), 'romance')
  AND ({sql_decimal('anoLancamento')}) BETWEEN 2000 AND 2020
  AND ({sql_decimal('numeroVotos')}) > 100
  AND ({sql_decimal('notaMedia')}) >= 6
  AND id IS NOT NULL
"""

RESOLVE_IMDB_IDS_SQL = f"""
WITH c AS ({CANDIDATES_SQL})
SELECT c.id,
       CASE WHEN l.http_status = 200 AND l.movie_results[1].id IS NOT NULL AND l.movie_results[1].id <> 0
            THEN l.movie_results[1].id END AS tmdb_id
FROM c LEFT JOIN id_lookup l ON c.id = l.imdb_id
"""

_ERRO = "CASE WHEN r.tmdb_id IS NULL THEN {unresolved} WHEN {a}.st = 200 THEN NULL ELSE coalesce(CAST({a}.st AS VARCHAR), '404') END"

ENRICH_CANDIDATES_SQL = f"""
WITH r AS ({RESOLVE_IMDB_IDS_SQL}),
     resp AS (SELECT tmdb_id, endpoint, any_value(http_status) AS st, any_value(body) AS body FROM responses GROUP BY 1, 2)
SELECT r.id, r.tmdb_id,
       {_ERRO.format(unresolved="'TMDB_ID_not_found'", a='d')} AS details_erro,
       {_ERRO.format(unresolved='NULL', a='c')} AS credits_erro,
       {_ERRO.format(unresolved='NULL', a='k')} AS keywords_erro,
       CASE WHEN r.tmdb_id IS NOT NULL AND d.st = 200 THEN CAST(json_extract(d.body, '$.id') AS BIGINT) END AS details_id,
       CASE WHEN r.tmdb_id IS NOT NULL AND d.st = 200 THEN json_extract_string(d.body, '$.title') END AS title,
       CASE WHEN r.tmdb_id IS NOT NULL AND c.st = 200
            THEN CAST(coalesce(json_array_length(c.body, '$.crew'), 0) AS INTEGER) END AS n_crew
FROM r
LEFT JOIN resp d ON d.tmdb_id = r.tmdb_id AND d.endpoint = 'details'
LEFT JOIN resp c ON c.tmdb_id = r.tmdb_id AND c.endpoint = 'credits'
LEFT JOIN resp k ON k.tmdb_id = r.tmdb_id AND k.endpoint = 'keywords'
"""

PENDING_ENRICHMENT_IDS_SQL = f"""
WITH c AS ({CANDIDATES_SQL})
SELECT id FROM c WHERE NOT EXISTS (
  SELECT 1 FROM api_raw a WHERE a.id = c.id AND coalesce(a.details.erro, '') = '' AND a.details.id IS NOT NULL)
"""

API_LATEST_PER_FILM_SQL = f"""
WITH t AS ({CLEAN_API_TRUSTED_SQL}),
s AS (
  SELECT CAST(details.id AS VARCHAR) AS movie_id, id AS imdb_id, tmdb_id, dt, details.title AS title,
         details.release_date AS release_date, details.vote_average AS notamedia, details.vote_count AS numerovotos,
         details.budget AS budget, details.revenue AS revenue, details.popularity AS popularity,
         details.origin_country AS origin_country
  FROM t)
SELECT movie_id, imdb_id, tmdb_id, dt, title, release_date, notamedia, numerovotos, budget, revenue, popularity,
       origin_country FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY dt DESC NULLS LAST, numerovotos DESC NULLS LAST,
         notamedia DESC NULLS LAST, popularity DESC NULLS LAST, imdb_id DESC NULLS LAST, tmdb_id DESC NULLS LAST,
         title DESC NULLS LAST, release_date DESC NULLS LAST, budget DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
  FROM s) WHERE rn = 1
"""

API_ERROR_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_raw),
e AS (SELECT 'details' AS endpoint, details.erro AS erro FROM d
      UNION ALL SELECT 'credits', credits.erro FROM d
      UNION ALL SELECT 'keywords', keywords.erro FROM d)
SELECT endpoint, erro, CAST(count(*) AS BIGINT) AS records FROM e WHERE erro IS NOT NULL AND erro <> '' GROUP BY 1, 2
"""

API_DAILY_PARTITIONS_SQL = f"""
SELECT dt, CAST(count(*) AS BIGINT) AS rows FROM ({CLEAN_API_TRUSTED_SQL}) GROUP BY dt ORDER BY dt
"""

API_SNAPSHOT_DRIFT_SQL = f"""
WITH s AS (
  SELECT CAST(details.id AS VARCHAR) AS movie_id, dt, details.vote_count AS v, details.vote_average AS r,
         details.popularity AS p
  FROM api_raw WHERE coalesce(details.erro, '') = '' AND details.id IS NOT NULL),
f AS (SELECT movie_id, dt, v, p, row_number() OVER (PARTITION BY movie_id ORDER BY dt ASC NULLS LAST,
             v ASC NULLS LAST, p ASC NULLS LAST) AS rn FROM s),
l AS (SELECT movie_id, dt, v, p, row_number() OVER (PARTITION BY movie_id ORDER BY dt DESC NULLS LAST,
             v DESC NULLS LAST, r DESC NULLS LAST, p DESC NULLS LAST) AS rn FROM s),
d AS (SELECT movie_id, CAST(count(DISTINCT dt) AS INTEGER) AS days FROM s GROUP BY movie_id)
SELECT f.movie_id, f.dt AS first_dt, l.dt AS latest_dt, d.days, l.v - f.v AS vote_change, l.p - f.p AS popularity_change
FROM f JOIN l ON f.movie_id = l.movie_id AND l.rn = 1 JOIN d ON d.movie_id = f.movie_id WHERE f.rn = 1
"""
