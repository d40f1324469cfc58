"""Frequency tables, and exact statistics computed from them.

Delays are whole minutes within about a day, so a group of any size has only a few thousand
distinct values. Spark pre-aggregates their counts before the shuffle, which makes exact medians,
ranks and likelihoods as cheap for a skewed group with a third of all flights as for any other.

A frequency table has its group columns, ``value`` and ``frequency``. The aggregates below apply to
such a table and skip null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each value of ``column`` per group, including nulls."""
    return df.groupBy(*by, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def count() -> Column:
    """Return the number of non-null values."""
    return F.zeroifnull(F.sum(F.when(F.col("value").isNotNull(), F.col("frequency"))))


def count_nulls() -> Column:
    """Return the number of null values."""
    return F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("frequency"))))


def mean(expr: Column | None = None) -> Column:
    """Return the frequency-weighted mean of the values, or of ``expr`` if given."""
    term = F.col("value") if expr is None else expr
    return F.try_divide(F.sum(term * F.col("frequency")), count())


def variance(expr: Column | None = None, ddof: int = 1) -> Column:
    """Return the variance with divisor n - ``ddof``, or null if the divisor is not positive.

    Uses raw sums, so center ``expr`` first if its mean is much larger than its standard deviation.
    """
    term = F.col("value") if expr is None else expr
    var_pop = F.greatest(mean(term * term) - F.pow(mean(term), 2), F.lit(0.0))
    var_pop = F.when(F.min("value") < F.max("value"), var_pop).otherwise(0.0)
    return F.when(count() > ddof, var_pop * count() / (count() - ddof))


def stddev(expr: Column | None = None, ddof: int = 1) -> Column:
    """Return the standard deviation, the square root of ``variance``."""
    return F.sqrt(variance(expr, ddof))


def quantiles(probabilities: Sequence[float]) -> Column:
    """Return an array of exact quantiles, linearly interpolated between adjacent values."""
    return F.percentile("value", list(probabilities), F.col("frequency"))


def median() -> Column:
    """Return the exact median."""
    return quantiles([0.5])[0]


def quartiles(*names: str) -> list[Column]:
    """Return the three exact quartiles, aliased to the given names."""
    values = quantiles(QUARTILES)
    return [values[index].alias(name) for index, name in enumerate(names)]
