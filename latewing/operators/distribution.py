"""Distribution statistics for histograms and Q-Q, box and violin plots.

Every function except ``build_population_counts`` takes a frequency table and its group columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.probability import zero_below
from latewing.operators import frequencies as freq
from latewing.operators.reshape import explode_rows
from latewing.sources.staging import stage
from latewing.sources.tables import append_literal_rows

MIN_DENSITY = 1e-12


def build_population_counts(
    df: DataFrame, column: str, max_stddevs: float = 3
) -> DataFrame:
    """Build a frequency table by ``population``: 'all' values, and 'trimmed' of high outliers.

    Trimming keeps values below ``max_stddevs`` sample standard deviations, measured from zero
    rather than from the mean. Excluded rows are retained with a null value, and both populations
    appear even if they are empty.
    """
    counts = stage(freq.count_values(df, column)).rows
    threshold = counts.agg(max_stddevs * freq.stddev()).scalar()
    value = F.col("value")
    populations = [("all", value), ("trimmed", F.when(value < F.col("limit"), value))]
    return (
        append_literal_rows(counts, [(None, 0)])
        .withColumn("limit", threshold)
        .select(explode_rows(["population", "value"], populations), "frequency")
    )


def summarize(
    counts: DataFrame, by: Sequence[str], coverage: float = 0.68
) -> DataFrame:
    """Compute counts, mean, median, standard deviation and a fitted normal's central interval."""
    half_width = NormalDist().inv_cdf((1 + coverage) / 2) * F.col("std")
    return (
        counts.groupBy(*by)
        .agg(
            freq.count().alias("n"),
            freq.count_nulls().alias("n_left_out"),
            freq.mean().alias("mean"),
            freq.median().alias("median"),
            freq.stddev().alias("std"),
        )
        .withColumn("interval_low", F.col("mean") - half_width)
        .withColumn("interval_high", F.col("mean") + half_width)
    )


def histogram(counts: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins exclude their upper edge, except for the last. A constant group gets a range of width 1.
    """
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    non_null = counts.filter(F.col("value").isNotNull())
    ranges = non_null.groupBy(*by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
    )
    low = F.col("low")
    span = F.col("span")
    index = F.col("bin")
    assigned_bin = F.least(
        F.floor(n_bins * (F.col("value") - low) / span), F.lit(n_bins - 1)
    )
    bin_counts = (
        non_null.join(ranges, list(by))
        .groupBy(*by, assigned_bin.cast("int").alias("bin"))
        .agg(F.sum("frequency").alias("n"))
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .join(bin_counts, [*by, "bin"], "left")
        .select(
            *by,
            "bin",
            (low + index * span / n_bins).alias("bin_low"),
            (low + (index + 1) * span / n_bins).alias("bin_high"),
            F.zeroifnull("n").alias("n"),
        )
    )


def qq_table(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute sample and standard normal percentiles 1 to 99, and the Q-Q reference line."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    normal_quantile = F.lit([NormalDist().inv_cdf(p) for p in probabilities])[
        F.col("index")
    ]
    return (
        counts.groupBy(*by)
        .agg(
            freq.count().alias("n"),
            freq.mean().alias("mean"),
            freq.stddev(ddof=0).alias("std"),
            freq.quantiles(probabilities).alias("quantiles"),
        )
        .filter("n >= 2")
        .select("*", F.posexplode("quantiles").alias("index", "quantile"))
        .select(
            *by,
            (F.col("index") + 1).alias("percent"),
            "quantile",
            normal_quantile.alias("normal_quantile"),
            (F.col("mean") + normal_quantile * F.col("std")).alias("line_value"),
        )
    )


def box_stats(
    counts: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers within ``iqr_multiplier`` IQRs of the box, and outlier counts."""
    quartiles = counts.groupBy(*by).agg(*freq.quartiles("q1", "median", "q3"))
    value = F.col("value")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        counts.join(quartiles, list(by))
        .groupBy(*by, "q1", "median", "q3")
        .agg(
            F.sum("frequency").alias("n_rows"),
            freq.count().alias("n_values"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("frequency")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )


def kernel_density(
    counts: DataFrame, by: Sequence[str], grid_min: int, grid_max: int
) -> DataFrame:
    """Estimate the Gaussian kernel density at each integer ``point`` in [grid_min, grid_max].

    The bandwidth follows Scott's rule. Constant groups have no valid bandwidth and are omitted.
    """
    bandwidths = (
        counts.groupBy(*by)
        .agg(freq.count().alias("n"), freq.stddev().alias("std"))
        .filter("std > 0")
        .withColumn("bandwidth", F.col("std") * F.pow("n", -1 / 5))
    )
    bandwidth = F.col("bandwidth")
    z = (F.col("point") - F.col("value")) / bandwidth
    kernel = F.exp(-z * z / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        counts.join(bandwidths, list(by))
        .withColumn("point", F.explode(F.sequence(F.lit(grid_min), F.lit(grid_max))))
        .groupBy(*by, "point", "bandwidth")
        .agg(zero_below(freq.mean(kernel), MIN_DENSITY).alias("density"))
    )
