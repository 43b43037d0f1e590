"""Explicit schemas of the nested API records and the stored responses.

Inferring JSON schemas is both slow (a full pass over the input) and unsafe:
a field no record carries, such as ``erro`` on a clean day, would vanish and
break later projections. These schemas are therefore always passed to readers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GENRE = _s(("id", LongType()), ("name", StringType()))
PRODUCTION_COUNTRY = _s(("iso_3166_1", StringType()), ("name", StringType()))
SPOKEN_LANGUAGE = _s(("iso_639_1", StringType()), ("name", StringType()))
CAST_MEMBER = _s(("id", LongType()), ("name", StringType()), ("character", StringType()))
CREW_MEMBER = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("job", StringType()),
    ("gender", LongType()),
    ("known_for_department", StringType()),
    ("popularity", DoubleType()),
)
KEYWORD = _s(("id", LongType()), ("name", StringType()))

DETAIL_FIELDS = [
    ("id", LongType()),
    ("title", StringType()),
    ("original_title", StringType()),
    ("runtime", LongType()),
    ("release_date", StringType()),
    ("vote_average", DoubleType()),
    ("vote_count", LongType()),
    ("budget", LongType()),
    ("revenue", LongType()),
    ("adult", BooleanType()),
    ("status", StringType()),
    ("genres", ArrayType(GENRE)),
    ("production_countries", ArrayType(PRODUCTION_COUNTRY)),
    ("origin_country", ArrayType(StringType())),
    ("spoken_languages", ArrayType(SPOKEN_LANGUAGE)),
    ("popularity", DoubleType()),
    ("tagline", StringType()),
    ("video", BooleanType()),
    ("imdb_id", StringType()),
    ("homepage", StringType()),
]

# Endpoint bodies as the API returns them on success.
DETAILS_BODY = _s(*DETAIL_FIELDS)
CREDITS_BODY = _s(("id", LongType()), ("cast", ArrayType(CAST_MEMBER)), ("crew", ArrayType(CREW_MEMBER)))
KEYWORDS_BODY = _s(("id", LongType()), ("keywords", ArrayType(KEYWORD)))

# Landed records: each endpoint carries an ``erro`` field beside its body.
DETAILS = _s(("erro", StringType()), *DETAIL_FIELDS)
CREDITS = _s(("erro", StringType()), ("cast", ArrayType(CAST_MEMBER)), ("crew", ArrayType(CREW_MEMBER)))
KEYWORDS = _s(("erro", StringType()), ("keywords", ArrayType(KEYWORD)))

API_RECORD = StructType(
    [
        StructField("id", StringType(), True),
        StructField("tmdb_id", LongType(), True),
        StructField("details", DETAILS, True),
        StructField("credits", CREDITS, True),
        StructField("keywords", KEYWORDS, True),
        StructField("dt", DateType(), True),
        StructField("source_file", StringType(), True),
    ]
)

ID_LOOKUP = StructType(
    [
        StructField("imdb_id", StringType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("movie_results", ArrayType(_s(("id", LongType()))), True),
        StructField("fetched_at", TimestampType(), True),
    ]
)

RESPONSES = StructType(
    [
        StructField("tmdb_id", LongType(), True),
        StructField("endpoint", StringType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
)

# Raw film-credit file: 15 text columns, header spelling of the source.
MOVIES_RAW_COLUMNS = [
    "id",
    "tituloPincipal",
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

MOVIES_RAW = StructType([StructField(c, StringType(), True) for c in MOVIES_RAW_COLUMNS])

TITLES_RAW = StructType(
    [
        StructField("show_id", StringType(), True),
        StructField("type", StringType(), True),
        StructField("title", StringType(), True),
        StructField("director", StringType(), True),
        StructField("cast", StringType(), True),
        StructField("country", StringType(), True),
        StructField("date_added", StringType(), True),
        StructField("release_year", IntegerType(), True),
        StructField("rating", StringType(), True),
        StructField("duration", StringType(), True),
        StructField("listed_in", StringType(), True),
        StructField("description", StringType(), True),
    ]
)
