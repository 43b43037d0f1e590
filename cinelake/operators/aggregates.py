"""Grouped counts, sorts and guarded statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.cleaning import q


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """Global row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str | Column], alias: str = "total") -> DataFrame:
    """Rows per group; combined on the map side, so hot keys do not skew the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sort_descending(df: DataFrame, measure: str, tie_break: Sequence[str]) -> DataFrame:
    """Largest measure first, ties broken by the given columns ascending."""
    return df.orderBy(F.col(measure).desc(), *[q(c).asc() for c in tie_break])


def sort_ascending(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending order with NULLs last."""
    return df.orderBy(*[q(c).asc_nulls_last() for c in cols])


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a fixed order when one is given (a top-n sort)."""
    if order_by:
        df = df.orderBy(*[(q(c).asc_nulls_last() if isinstance(c, str) else c) for c in order_by])
    return df.limit(n)


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than two rows or a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def least_squares(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Slope, intercept and r^2 of the ordinary least-squares line y = a + b x.

    Slope and intercept are NULL with fewer than two rows or constant x;
    r^2 is also NULL when y is constant.
    """
    slope = F.try_divide(F.covar_samp(x, y), F.var_samp(x))
    intercept = F.avg(y) - slope * F.avg(x)
    r = pearson(x, y)
    return slope, intercept, r * r


#: A factor counts as dependent on others that explain all but this share of its variance.
LEAST_OWN_VARIANCE = 1e-10


def fit_factors(rows: DataFrame, target: str, factors: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on several factors: one row per term, ``intercept`` first.

    Returns term, coefficient, n (number of rows) and r2. One aggregation gathers
    means and covariances, however many rows there are; the small system they
    make is then solved in that one row. Where the rows don't determine a single
    fit (too few, a constant factor, factors that depend on each other),
    coefficient and r2 are NULL, and r2 also where ``target`` is constant.
    ``rows`` must have no NULL in these columns.
    """
    k = range(len(factors))
    x, y = [q(c).cast("double") for c in factors], q(target).cast("double")
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("variance"),
        *[F.avg(x[i]).alias(f"mean_{i}") for i in k],
        *[F.when(F.min(x[i]) < F.max(x[i]), F.stddev_pop(x[i])).alias(f"spread_{i}") for i in k],
        *[F.covar_pop(x[i], x[j]).alias(f"with_{i}_{j}") for i in k for j in k],
        *[F.covar_pop(x[i], y).alias(f"own_{i}") for i in k],
    )
    # In units of their spread, factors have correlations for a matrix, and each pivot is the share left unexplained.
    solved = moments.select(
        "*",
        *[F.try_divide(F.col(f"with_{i}_{j}"), F.col(f"spread_{i}") * F.col(f"spread_{j}")).alias(f"a_{i}_{j}") for i in k for j in k],
        *[F.try_divide(F.col(f"own_{i}"), F.col(f"spread_{i}")).alias(f"b_{i}") for i in k],
    )
    for p in k:
        pivot = F.when((F.col(f"a_{p}_{p}") > LEAST_OWN_VARIANCE) & (F.col("n") > len(factors)), F.col(f"a_{p}_{p}"))
        solved = solved.withColumns({c: F.col(c) / pivot for c in [f"b_{p}", *[f"a_{p}_{j}" for j in k]]})
        others = [i for i in k if i != p]
        less = {f"b_{i}": F.col(f"b_{i}") - F.col(f"a_{i}_{p}") * F.col(f"b_{p}") for i in others}
        solved = solved.withColumns(less | {f"a_{i}_{j}": F.col(f"a_{i}_{j}") - F.col(f"a_{i}_{p}") * F.col(f"a_{p}_{j}") for i in others for j in k})
    slopes = [F.col(f"b_{i}") / F.col(f"spread_{i}") for i in k]
    explained = sum((slopes[i] * F.col(f"own_{i}") for i in k), F.lit(0.0))
    intercept = F.col("mean") - sum((slopes[i] * F.col(f"mean_{i}") for i in k), F.lit(0.0))
    terms = [F.struct(F.lit(name).alias("term"), value.alias("coefficient")) for name, value in zip(["intercept", *factors], [intercept, *slopes])]
    return solved.select("n", F.try_divide(explained, F.col("variance")).alias("r2"), F.inline(F.array(*terms))).select("term", "coefficient", "n", "r2")


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero, returning a double.

    Pass a decimal (for example a mean computed over decimal values) so that
    the rounding sees the exact value rather than its binary approximation.
    """
    return F.round(c, scale).cast("double")
