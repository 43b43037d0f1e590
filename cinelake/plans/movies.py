"""Movies pipeline, first half: trusted film-credit rows, trusted API records
and the combined 31-column table.

The trusted steps are narrow projections plus one exact-duplicate removal
each (a hash aggregate over whole rows, combined on the map side). The
combined table is a plain union of two projections: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.functions.text import norm, split_raw, text_to_double, text_to_int
from cinelake.operators.cleaning import (
    drop_empty_rows,
    drop_error_records,
    filter_not_null,
    nullify_sentinels,
    q,
    rename_columns,
)
from cinelake.operators.relational import distinct_rows, union_all
from cinelake.sources import schemas

MOVIES_TRUSTED_COLUMNS = [
    "id",
    "tituloPrincipal",
    "tituloOriginal",
    "anoLancamento",
    "tempoMinutos",
    "genero",
    "notaMedia",
    "numeroVotos",
    "generoArtista",
    "personagem",
    "nomeArtista",
    "anoNascimento",
    "anoFalecimento",
    "profissao",
    "titulosMaisConhecidos",
]

MOVIES_NUMERIC_TYPES = {
    "anoLancamento": "int",
    "tempoMinutos": "int",
    "numeroVotos": "int",
    "anoNascimento": "int",
    "anoFalecimento": "int",
    "notaMedia": "double",
}


def clean_movies_trusted(raw: DataFrame) -> DataFrame:
    """Raw film-credit text rows to the typed trusted table.

    In order: fix the header typo, ``\\N`` to NULL, drop all-NULL rows, drop
    exact duplicates (before trimming, so near copies survive), cast the
    numbers, normalize text and split the three list columns. List tokens
    are neither trimmed nor filtered. The steps before and after the
    deduplication are each fused into one projection.
    """
    return _typed(distinct_rows(drop_empty_rows(_named(raw))))


def typed_movies(raw: DataFrame) -> DataFrame:
    """The trusted film-credit rows with exact repeats and all-NULL rows left in.

    For results that neither can change: finding them takes every column,
    while a plan on these rows scans only the columns it uses.
    """
    return _typed(_named(raw))


def _named(raw: DataFrame) -> DataFrame:
    return nullify_sentinels(rename_columns(raw, {"tituloPincipal": "tituloPrincipal"}))


def _typed(df: DataFrame) -> DataFrame:
    lower_cols = {"genero", "generoArtista", "profissao"}
    trim_cols = {"tituloPrincipal", "tituloOriginal", "nomeArtista", "personagem"}
    split_cols = {"genero", "profissao", "titulosMaisConhecidos"}

    def final(c: str):
        if c in MOVIES_NUMERIC_TYPES:
            return (text_to_int(q(c)) if MOVIES_NUMERIC_TYPES[c] == "int" else text_to_double(q(c))).alias(c)
        expr = norm(q(c)) if c in lower_cols else F.trim(q(c)) if c in trim_cols else q(c)
        return (split_raw(expr) if c in split_cols else expr).alias(c)

    return df.select(*[final(c) for c in MOVIES_TRUSTED_COLUMNS])


def conform_api_records(df: DataFrame, schema: StructType = schemas.API_RECORD) -> DataFrame:
    """Cast landed records to the fixed nested schema, field by field (no-op when they match)."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def usable_api_records(df: DataFrame) -> DataFrame:
    """Records whose details call succeeded and carry a film id."""
    return filter_not_null(drop_error_records(df, "details.erro"), ["details.id"])


def clean_api_trusted(api_raw: DataFrame) -> DataFrame:
    """Usable API records, exact repeats removed; types and values unchanged.

    Errors in credits or keywords do not drop a record. Rows differing in
    any field (another day, drifted votes) all stay.
    """
    return distinct_rows(usable_api_records(conform_api_records(api_raw)))


COMBINED_COLUMNS = [
    "id",
    "tituloprincipal",
    "titulooriginal",
    "tempominutos",
    "release_date",
    "notamedia",
    "numerovotos",
    "budget",
    "revenue",
    "adult",
    "status",
    "generos_json",
    "production_countries",
    "origin_country",
    "spoken_languages",
    "popularity",
    "tagline",
    "video",
    "imdb_id",
    "homepage",
    "cast",
    "crew",
    "release_year",
    "generos_csv",
    "generoartista",
    "personagem",
    "nomeartista",
    "anonascimento",
    "anofalecimento",
    "profissao",
    "titulosmaisconhecidos",
]

COMBINED_TYPES = {
    "id": "string",
    "tituloprincipal": "string",
    "titulooriginal": "string",
    "tempominutos": "bigint",
    "release_date": "string",
    "notamedia": "double",
    "numerovotos": "bigint",
    "budget": "bigint",
    "revenue": "bigint",
    "adult": "boolean",
    "status": "string",
    "generos_json": "array<struct<id:bigint,name:string>>",
    "production_countries": "array<struct<iso_3166_1:string,name:string>>",
    "origin_country": "array<string>",
    "spoken_languages": "array<struct<iso_639_1:string,name:string>>",
    "popularity": "double",
    "tagline": "string",
    "video": "boolean",
    "imdb_id": "string",
    "homepage": "string",
    "cast": "array<struct<id:bigint,name:string,character:string>>",
    "crew": "array<struct<id:bigint,name:string,job:string,gender:bigint,known_for_department:string,popularity:double>>",
    "release_year": "int",
    "generos_csv": "array<string>",
    "generoartista": "string",
    "personagem": "string",
    "nomeartista": "string",
    "anonascimento": "int",
    "anofalecimento": "int",
    "profissao": "array<string>",
    "titulosmaisconhecidos": "array<string>",
}


def _complete(df: DataFrame) -> DataFrame:
    """Add the absent combined columns as typed NULLs, in combined order."""
    have = set(df.columns)
    return df.select(
        *[(q(c) if c in have else F.lit(None)).cast(COMBINED_TYPES[c]).alias(c) for c in COMBINED_COLUMNS]
    )


def api_rows(api_trusted: DataFrame) -> DataFrame:
    """The API side of the combined table: 22 flattened fields, id as decimal text."""
    d, c = "details", "credits"
    return _complete(
        api_trusted.select(
            F.col(f"{d}.id").cast("string").alias("id"),
            F.col(f"{d}.title").alias("tituloprincipal"),
            F.col(f"{d}.original_title").alias("titulooriginal"),
            F.col(f"{d}.runtime").alias("tempominutos"),
            F.col(f"{d}.release_date").alias("release_date"),
            F.col(f"{d}.vote_average").alias("notamedia"),
            F.col(f"{d}.vote_count").alias("numerovotos"),
            F.col(f"{d}.budget").alias("budget"),
            F.col(f"{d}.revenue").alias("revenue"),
            F.col(f"{d}.adult").alias("adult"),
            F.col(f"{d}.status").alias("status"),
            F.col(f"{d}.genres").alias("generos_json"),
            F.col(f"{d}.production_countries").alias("production_countries"),
            F.col(f"{d}.origin_country").alias("origin_country"),
            F.col(f"{d}.spoken_languages").alias("spoken_languages"),
            F.col(f"{d}.popularity").alias("popularity"),
            F.col(f"{d}.tagline").alias("tagline"),
            F.col(f"{d}.video").alias("video"),
            F.col(f"{d}.imdb_id").alias("imdb_id"),
            F.col(f"{d}.homepage").alias("homepage"),
            F.col(f"{c}.cast").alias("cast"),
            F.col(f"{c}.crew").alias("crew"),
        )
    )


def csv_rows(movies_trusted: DataFrame) -> DataFrame:
    """The film-credit side of the combined table; API-only columns are NULL."""
    return _complete(
        movies_trusted.select(
            q("id").alias("id"),
            q("tituloPrincipal").alias("tituloprincipal"),
            q("tituloOriginal").alias("titulooriginal"),
            q("tempoMinutos").alias("tempominutos"),
            q("notaMedia").alias("notamedia"),
            q("numeroVotos").alias("numerovotos"),
            q("anoLancamento").alias("release_year"),
            q("genero").alias("generos_csv"),
            q("generoArtista").alias("generoartista"),
            q("personagem").alias("personagem"),
            q("nomeArtista").alias("nomeartista"),
            q("anoNascimento").alias("anonascimento"),
            q("anoFalecimento").alias("anofalecimento"),
            q("profissao").alias("profissao"),
            q("titulosMaisConhecidos").alias("titulosmaisconhecidos"),
        )
    )


def combine_sources(api_trusted: DataFrame, movies_trusted: DataFrame) -> DataFrame:
    """Stack API films and film-credit rows into the 31-column table (keywords dropped).

    Both sides are already complete and in combined order, so a positional
    union stacks them without a shuffle.
    """
    return union_all(api_rows(api_trusted), csv_rows(movies_trusted))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named movies_raw and api_raw.
# ---------------------------------------------------------------------------

_WHOLE_RE = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_RE = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"


def sql_whole(expr: str, type_name: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_WHOLE_RE}') THEN try_cast(trim({expr}) AS {type_name}) END"


def sql_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_DECIMAL_RE}') THEN try_cast(trim({expr}) AS DOUBLE) END"


_RAW_COLS = [
    ("id", "id"),
    ("tituloPincipal", "tituloPrincipal"),
    ("tituloOriginal", "tituloOriginal"),
    ("anoLancamento", "anoLancamento"),
    ("tempoMinutos", "tempoMinutos"),
    ("genero", "genero"),
    ("notaMedia", "notaMedia"),
    ("numeroVotos", "numeroVotos"),
    ("generoArtista", "generoArtista"),
    ("personagem", "personagem"),
    ("nomeArtista", "nomeArtista"),
    ("anoNascimento", "anoNascimento"),
    ("anoFalecimento", "anoFalecimento"),
    ("profissao", "profissao"),
    ("titulosMaisConhecidos", "titulosMaisConhecidos"),
]

_NULLIFIED = ", ".join(f"nullif({src}, '\\N') AS {dst}" for src, dst in _RAW_COLS)
_ALL_NULL = " AND ".join(f"{dst} IS NULL" for _, dst in _RAW_COLS)

CLEAN_MOVIES_TRUSTED_SQL = f"""
WITH n AS (
  SELECT DISTINCT * FROM (SELECT {_NULLIFIED} FROM movies_raw) WHERE NOT ({_ALL_NULL})
)
SELECT id,
       trim(tituloPrincipal) AS tituloPrincipal,
       trim(tituloOriginal) AS tituloOriginal,
       {sql_whole('anoLancamento')} AS anoLancamento,
       {sql_whole('tempoMinutos')} AS tempoMinutos,
       string_split(lower(trim(genero)), ',') AS genero,
       {sql_decimal('notaMedia')} AS notaMedia,
       {sql_whole('numeroVotos')} AS numeroVotos,
       lower(trim(generoArtista)) AS generoArtista,
       trim(personagem) AS personagem,
       trim(nomeArtista) AS nomeArtista,
       {sql_whole('anoNascimento')} AS anoNascimento,
       {sql_whole('anoFalecimento')} AS anoFalecimento,
       string_split(lower(trim(profissao)), ',') AS profissao,
       string_split(titulosMaisConhecidos, ',') AS titulosMaisConhecidos
FROM n
"""

CLEAN_API_TRUSTED_SQL = """
SELECT DISTINCT id, tmdb_id, details, credits, keywords, dt, source_file FROM api_raw
WHERE coalesce(details.erro, '') = '' AND details.id IS NOT NULL
"""

COMBINE_SOURCES_SQL = f"""
WITH api AS ({CLEAN_API_TRUSTED_SQL}), mv AS ({CLEAN_MOVIES_TRUSTED_SQL})
SELECT CAST(details.id AS VARCHAR) AS id, details.title AS tituloprincipal, details.original_title AS titulooriginal,
       details.runtime AS tempominutos, details.release_date AS release_date, details.vote_average AS notamedia,
       details.vote_count AS numerovotos, details.budget AS budget, details.revenue AS revenue, details.adult AS adult,
       details.status AS status, details.genres AS generos_json, details.production_countries AS production_countries,
       details.origin_country AS origin_country, details.spoken_languages AS spoken_languages,
       details.popularity AS popularity, details.tagline AS tagline, details.video AS video, details.imdb_id AS imdb_id,
       details.homepage AS homepage, credits."cast" AS "cast", credits.crew AS crew,
       NULL::INTEGER AS release_year, NULL::VARCHAR[] AS generos_csv, NULL::VARCHAR AS generoartista,
       NULL::VARCHAR AS personagem, NULL::VARCHAR AS nomeartista, NULL::INTEGER AS anonascimento,
       NULL::INTEGER AS anofalecimento, NULL::VARCHAR[] AS profissao, NULL::VARCHAR[] AS titulosmaisconhecidos
FROM api
UNION ALL
SELECT id, tituloPrincipal, tituloOriginal, CAST(tempoMinutos AS BIGINT), NULL, notaMedia, CAST(numeroVotos AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       anoLancamento, genero, generoArtista, personagem, nomeArtista, anoNascimento, anoFalecimento, profissao,
       titulosMaisConhecidos
FROM mv
"""
