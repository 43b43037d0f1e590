"""Analyses of the film-credit rows: data quality, artists, professions,
known-for links and genre-by-year ratings.

Distinct counts are written as two grouped aggregates (first by the
distinct key, then by the group), each combined on the map side, instead of
one ``count(DISTINCT)`` that expands every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import is_decimal_number, is_whole_number
from cinelake.operators.cleaning import SENTINEL_MISSING, q
from cinelake.plans.movies import CLEAN_MOVIES_TRUSTED_SQL

NUMERIC_TEXT_COLUMNS = {
    "anoLancamento": "whole",
    "tempoMinutos": "whole",
    "notaMedia": "decimal",
    "numeroVotos": "whole",
    "anoNascimento": "whole",
    "anoFalecimento": "whole",
}


def movies_cast_failures(raw: DataFrame) -> DataFrame:
    """Per numeric text column: cells missing (NULL or ``\\N``) and cells that are not numbers.

    One pass over the raw rows computes all twelve counts; the result is
    unpivoted to one row per column.
    """
    aggs = []
    for c, kind in NUMERIC_TEXT_COLUMNS.items():
        missing = q(c).isNull() | (q(c) == SENTINEL_MISSING)
        valid = is_whole_number(q(c)) if kind == "whole" else is_decimal_number(q(c))
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"{c}__missing"))
        aggs.append(F.sum(F.when(~missing & ~valid, 1).otherwise(0)).alias(f"{c}__invalid"))
    totals = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"{c}__missing"), F.lit(0)).cast("bigint").alias("missing"),
                    F.coalesce(F.col(f"{c}__invalid"), F.lit(0)).cast("bigint").alias("invalid"),
                )
                for c in NUMERIC_TEXT_COLUMNS
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")


def artist_film_counts(trusted: DataFrame) -> DataFrame:
    """Per artist: distinct films and credit rows, most films first."""
    per_film = trusted.where(q("nomeArtista").isNotNull()).groupBy("nomeArtista", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_film.groupBy("nomeArtista")
        .agg(F.count("id").alias("films"), F.sum("n").cast("bigint").alias("credits"))
        .orderBy(F.col("films").desc(), F.col("credits").desc(), F.col("nomeArtista"))
    )


def artist_profession_bridge(trusted: DataFrame) -> DataFrame:
    """Distinct (artist, profession) pairs, professions as stored."""
    rows = trusted.where(q("nomeArtista").isNotNull() & q("profissao").isNotNull())
    return rows.select("nomeArtista", F.explode("profissao").alias("profession")).distinct()


def film_ids(trusted: DataFrame) -> DataFrame:
    """The distinct film ids of the credit data, as title_id."""
    return trusted.where(q("id").isNotNull()).select(F.col("id").alias("title_id")).distinct()


def known_for_bridge(trusted: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct (artist, known-for id) pairs, flagged when the film is in the credit data.

    ``films`` holds what :func:`film_ids` returns. Pass a stored copy of it:
    adaptive execution then splits a title that many artists are known for.
    """
    rows = trusted.where(q("nomeArtista").isNotNull() & q("titulosMaisConhecidos").isNotNull())
    pairs = rows.select("nomeArtista", F.explode("titulosMaisConhecidos").alias("title_id")).distinct()
    return pairs.join(films.withColumn("title_known", F.lit(True)), "title_id", "left").select(
        "nomeArtista", "title_id", F.coalesce(F.col("title_known"), F.lit(False)).alias("title_known")
    )


def genre_yearly_ratings(trusted: DataFrame) -> DataFrame:
    """Per (genre, year): distinct films and the mean rating over distinct (film, rating) pairs."""
    genres = F.filter(F.transform("genero", lambda t: F.trim(t)), lambda t: t != "")
    rows = trusted.where(q("anoLancamento").isNotNull()).select(
        F.explode(genres).alias("genre"), "anoLancamento", "id", "notaMedia"
    )
    distinct = rows.distinct()
    return distinct.groupBy("genre", "anoLancamento").agg(
        F.count_distinct("id").alias("films"), F.avg("notaMedia").alias("mean_rating")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view named movies_raw.
# ---------------------------------------------------------------------------

_MISSING = "({c} IS NULL OR {c} = '\\N')"
_VALID = {
    "whole": r"regexp_matches({c}, '^\s*[+-]?[0-9]+\s*$')",
    "decimal": r"regexp_matches({c}, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$')",
}

MOVIES_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_MISSING.format(c=c)}) AS BIGINT) AS missing, "
    f"CAST(count(*) FILTER (WHERE NOT {_MISSING.format(c=c)} AND NOT {_VALID[k].format(c=c)}) AS BIGINT) AS invalid "
    f"FROM movies_raw"
    for c, k in NUMERIC_TEXT_COLUMNS.items()
)

_WITH_TRUSTED = f"WITH t AS ({CLEAN_MOVIES_TRUSTED_SQL})"

ARTIST_FILM_COUNTS_SQL = f"""{_WITH_TRUSTED}
SELECT nomeArtista, CAST(count(DISTINCT id) AS BIGINT) AS films, CAST(count(*) AS BIGINT) AS credits
FROM t WHERE nomeArtista IS NOT NULL GROUP BY nomeArtista ORDER BY films DESC, credits DESC, nomeArtista
"""

ARTIST_PROFESSION_BRIDGE_SQL = f"""{_WITH_TRUSTED}
SELECT DISTINCT nomeArtista, unnest(profissao) AS profession FROM t WHERE nomeArtista IS NOT NULL AND profissao IS NOT NULL
"""

KNOWN_FOR_BRIDGE_SQL = f"""{_WITH_TRUSTED},
p AS (SELECT DISTINCT nomeArtista, unnest(titulosMaisConhecidos) AS title_id FROM t
      WHERE nomeArtista IS NOT NULL AND titulosMaisConhecidos IS NOT NULL),
f AS (SELECT DISTINCT id FROM t WHERE id IS NOT NULL)
SELECT p.nomeArtista, p.title_id, f.id IS NOT NULL AS title_known FROM p LEFT JOIN f ON p.title_id = f.id
"""

GENRE_YEARLY_RATINGS_SQL = f"""{_WITH_TRUSTED},
g AS (SELECT trim(unnest(genero)) AS genre, anoLancamento, id, notaMedia FROM t WHERE anoLancamento IS NOT NULL),
d AS (SELECT DISTINCT genre, anoLancamento, id, notaMedia FROM g WHERE genre <> '')
SELECT genre, anoLancamento, CAST(count(DISTINCT id) AS BIGINT) AS films, avg(notaMedia) AS mean_rating
FROM d GROUP BY genre, anoLancamento
"""
