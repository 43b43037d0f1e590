"""Joins split a key that holds half of all rows, and still give the right rows."""

import pytest
from pyspark.sql import functions as F

from cinelake.plans import credits, star

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def stored(spark, tmp_path):
    def store(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    return store


def rows_and_plan(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def hot_or(text):
    """'hot' on every other row, else a key shared by two rows."""
    return F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit(text), (F.col("id") % 10000).cast("string")))


def test_film_that_many_artists_are_known_for(spark, splitting, stored):
    rows = spark.range(0, 20000, 1, 4)
    trusted = rows.select(
        F.when(F.col("id") == 0, "hot").otherwise("other").alias("id"),
        F.concat(F.lit("artist "), "id").alias("nomeArtista"),
        F.array(hot_or("tt")).alias("titulosMaisConhecidos"),
    )
    found, plan = rows_and_plan(credits.known_for_bridge(trusted, stored(credits.film_ids(trusted), "films")))
    assert "skew=true" in plan
    assert len(found) == 20000
    assert all(r.title_known == (r.title_id == "hot") for r in found)


def test_director_of_many_films(spark, splitting, stored):
    rows = spark.range(0, 20000, 1, 4)
    film, director = F.col("id").cast("string").alias("movie_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("director_id")
    tables = {
        "fact_movie_rating": rows.select(film, director, F.lit(20000101).alias("date_key"), F.lit(6.5).alias("notamedia"), F.lit(10).alias("numerovotos")),
        "dim_movie": rows.select(film, F.lit("a").alias("tituloprincipal"), F.lit("b").alias("titulooriginal")),
        "dim_data": spark.sql("select 20000101 date_key, 2000 ano"),
        "dim_diretor": rows.select(director, F.lit("name").alias("nome_diretor"), F.lit(1).alias("gender")).distinct(),
        "dim_pais": rows.where("id < 10").select(film, F.lit("BR").alias("country_code")),
    }
    found, plan = rows_and_plan(star.rating_base({name: stored(df, name) for name, df in tables.items()}))
    assert "skew=true" in plan
    assert len(found) == 20000
    assert sum(r.country_code == "BR" for r in found) == 10
    assert sum(r.director_id == 7 for r in found) == 10001 and all(r.nome_diretor == "name" for r in found)
