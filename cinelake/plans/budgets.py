"""The budget dimension of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans.insights import DEFAULT_BUDGET_EDGES, budget_bands


def budget_dimension(films: DataFrame, edges=DEFAULT_BUDGET_EDGES) -> DataFrame:
    """Each film (movie_id, budget) with its budget, budget band and the band's edges in dollars.

    A band starts at ``lower_usd`` and ends before ``upper_usd``, which is NULL
    for the last one. Films without a positive budget stay, with NULL in every
    column but movie_id, so that joining facts to the dimension loses no row.
    """
    bands = F.array(
        *[
            F.struct(
                F.lit(number).cast("int").alias("band_no"),
                F.lit(label).alias("band"),
                F.lit(low or 0).cast("bigint").alias("lower_usd"),
                F.lit(high).cast("bigint").alias("upper_usd"),
            )
            for number, label, low, high in budget_bands(edges)
        ]
    )
    budget = F.when(F.col("budget") > 0, F.col("budget")).alias("budget_usd")

    def holds(band: F.Column) -> F.Column:
        return (F.col("budget_usd") >= band["lower_usd"]) & F.coalesce(F.col("budget_usd") < band["upper_usd"], F.lit(True))

    banded = films.select("movie_id", budget).withColumn("found", F.get(F.filter(bands, holds), F.lit(0)))
    return banded.select("movie_id", "budget_usd", "found.*")
