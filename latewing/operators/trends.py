"""Simple linear regression and correlation. Zero-variance columns yield nulls instead of errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators.reshape import name_at_position, unpivot_numeric
from latewing.sources.staging import stage


def has_multiple_values(column: Column | str) -> Column:
    """Build an aggregate that checks whether the column has at least two distinct values."""
    return F.min(column) < F.max(column)


def line(x: str, y: str) -> list[Column]:
    """Build ``slope``, ``intercept`` and ``r2`` aggregates for y on x over non-null pairs."""
    return [
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_multiple_values(x) & has_multiple_values(y), F.regr_r2(y, x)).alias(
            "r2"
        ),
    ]


def group_moments(y: str) -> list[Column]:
    """Build the per-group aggregates of the response required by ``fit_pooled_regression``."""
    sum_squares = F.when(has_multiple_values(y), F.count(y) * F.var_pop(y)).otherwise(
        0.0
    )
    return [F.count(y).alias("n"), F.avg(y).alias("mean"), sum_squares.alias("squares")]


def fit_pooled_regression(group_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a row-level linear regression from statistics of groups that each have a single ``x``.

    ``group_stats`` has the columns ``by``, ``x`` and those of ``group_moments``, which avoids
    joining individual rows to their group's x. The result also includes the between-group and
    within-group sums of squares.
    """
    n = F.col("n")
    x = F.when(F.col("n") > 0, F.col("x").cast("double"))
    mean = F.col("mean")
    mean_x, mean_y = (F.try_divide(F.sum(n * value), F.sum(n)) for value in (x, mean))
    centroid = F.struct(mean_x.alias("x"), mean_y.alias("y")).alias("center")
    staged_df = stage(group_stats).rows
    if by:
        with_centroid = staged_df.join(staged_df.groupBy(*by).agg(centroid), list(by))
    else:
        with_centroid = staged_df.withColumn("center", staged_df.agg(centroid).scalar())

    dx = x - F.col("center.x")
    dy = mean - F.col("center.y")
    ss_xx = F.sum(n * dx * dx)
    ss_xy = F.sum(n * dx * dy)
    ss_between = F.sum(n * dy * dy)
    ss_within = F.sum("squares")
    slope = F.when(has_multiple_values(x), ss_xy / ss_xx)
    return with_centroid.groupBy(*by).agg(
        F.zeroifnull(F.sum(n)).alias("n"),
        F.count(x).alias("n_groups"),
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        F.when(
            has_multiple_values(mean) | (ss_within > 0),
            slope * ss_xy / (ss_between + ss_within),
        ).alias("r2"),
        ss_between.alias("between_squares"),
        ss_within.alias("within_squares"),
    )


def label_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute Pearson's ``r`` of each ``feature`` with the label over ``n`` non-null pairs."""
    x = F.when(F.col(label).isNotNull(), F.col("value"))
    y = F.when(F.col("value").isNotNull(), F.col(label))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clipped_r = F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    return (
        df.select(label, unpivot_numeric(features))
        .select("position", x.alias("x"), y.alias("y"))
        .groupBy("position")
        .agg(
            F.count("x").alias("n"),
            F.when(
                has_multiple_values("x") & has_multiple_values("y"), clipped_r
            ).alias("r"),
        )
        .select(name_at_position(features).alias("feature"), "n", "r")
    )
