"""Significance tests over whole tables, computed from counts and moments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.probability import (
    f_upper_tail,
    kolmogorov_upper_tail,
    normal_cdf,
    normal_two_sided,
    zero_below,
)
from latewing.operators import frequencies as freq
from latewing.operators.reshape import explode_rows

_MIN_NORMALITY_SAMPLES = 8


def normality_test(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test on each group of a frequency table.

    The formulas follow D'Agostino, Belanger and D'Agostino (1990). All statistics except ``n`` are
    null for a group with fewer than eight values or zero variance.
    """
    means = counts.groupBy(*by).agg(freq.mean().alias("center"))
    m2, m3, m4 = (
        freq.mean(F.pow(F.col("value") - F.col("center"), k)) for k in (2, 3, 4)
    )
    is_testable = (freq.count() >= _MIN_NORMALITY_SAMPLES) & (
        F.min("value") < F.max("value")
    )
    n = F.when(F.col("skewness").isNotNull(), F.col("n").cast("double"))
    return (
        counts.join(means, list(by))
        .groupBy(*by)
        .agg(
            freq.count().alias("n"),
            F.when(is_testable, m3 / F.pow(m2, 1.5)).alias("skewness"),
            F.when(is_testable, m4 / F.pow(m2, 2) - 3).alias("excess_kurtosis"),
        )
        .withColumn("size", n)
        .withColumn("z_skewness", _skewness_score(F.col("skewness"), F.col("size")))
        .withColumn(
            "z_kurtosis", _kurtosis_score(F.col("excess_kurtosis"), F.col("size"))
        )
        .withColumn("k2", F.pow("z_skewness", 2) + F.pow("z_kurtosis", 2))
        .withColumn("p_value", zero_below(F.exp(-F.col("k2") / 2)))
        .drop("size")
    )


def _skewness_score(skewness: Column, n: Column) -> Column:
    standardized = skewness * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = F.sqrt(2 * (beta2 - 1)) - 2
    z_score = F.asinh(standardized * F.sqrt(w2_minus_1 / 2)) / F.sqrt(
        F.log1p(w2_minus_1) / 2
    )
    return F.when(w2_minus_1 > 0, z_score).otherwise(standardized)


def _kurtosis_score(excess_kurtosis: Column, n: Column) -> Column:
    variance = 24 * n * (n - 2) * (n - 3) / (F.pow(n + 1, 2) * (n + 3) * (n + 5))
    standardized = (excess_kurtosis + 6 / (n + 1)) / F.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / skew * (2 / skew + F.hypot(1.0, 2 / skew))
    ratio = F.try_divide(1 - 2 / dof, 1 + standardized * F.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - F.cbrt(ratio)) / F.sqrt(2 / (9 * dof))


def lognormal_ks_test(counts: DataFrame, fits: DataFrame, name_col: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of a frequency table against each of a few log-normal ``fits``.

    ``fits`` has ``shape``, ``loc``, ``scale`` and the column named by ``name_col``. The distance is
    measured just below and at each distinct value, so ties form one step of the empirical CDF.
    """
    fit_params = fits.agg(
        F.collect_list(F.struct(name_col, "shape", "loc", "scale"))
    ).scalar()
    value = F.col("value")
    weight = F.when(F.col("value").isNotNull(), F.col("frequency"))
    fit_window = Window.partitionBy(name_col)
    z = F.log((value - F.col("loc")) / F.col("scale")) / F.col("shape")
    cdf_steps = (
        counts.withColumn("curves", fit_params)
        .select("value", "frequency", F.inline("curves"))
        .withColumn(
            "expected", F.when(value <= F.col("loc"), 0.0).otherwise(normal_cdf(z))
        )
        .withColumn("reached", F.sum(weight).over(fit_window.orderBy("value")))
        .withColumn("total", F.sum(weight).over(fit_window))
    )
    expected = F.col("expected")
    cumulative = F.col("reached")
    total = F.col("total")
    distance = F.greatest(
        cumulative / total - expected, expected - (cumulative - weight) / total
    )
    return (
        cdf_steps.groupBy(name_col)
        .agg(freq.count().alias("n"), F.max(distance).alias("d_statistic"))
        .withColumn("p_value", kolmogorov_upper_tail(F.col("d_statistic"), F.col("n")))
    )


def one_way_anova(pooled_stats: DataFrame) -> DataFrame:
    """Add ``f_statistic`` and ``p_value`` to the output of ``trends.fit_pooled_regression``."""
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n") - F.col("n_groups")
    f = (F.col("between_squares") / dof_between) / (
        F.col("within_squares") / dof_within
    )
    return pooled_stats.withColumn(
        "f_statistic", F.when((dof_between > 0) & (F.col("within_squares") > 0), f)
    ).withColumn(
        "p_value",
        zero_below(f_upper_tail(F.col("f_statistic"), dof_between, dof_within)),
    )


def rank_sum_tests(
    counts: DataFrame, by: Sequence[str], column: str, classes: Sequence[str]
) -> DataFrame:
    """Run a two-sided Wilcoxon rank-sum test for each pair of ``classes`` in ``column``.

    ``counts`` is a frequency table grouped by ``by`` and ``column``. Ties get their mean rank, and
    no tie or continuity correction is applied.
    """
    is_valid = F.col("value").isNotNull() & F.col(column).isin(*classes)
    totals = [
        F.sum(F.when(is_valid & (F.col(column) == c), F.col("frequency")))
        for c in classes
    ]
    by_value = counts.groupBy(*by, "value").agg(
        F.array(*map(F.zeroifnull, totals)).alias("tally")
    )
    pairs = [
        (a, b, F.col("tally")[i], F.col("tally")[j])
        for (i, a), (j, b) in combinations(enumerate(classes), 2)
    ]
    keys = [*by, "class_a", "class_b"]
    n_tied = F.col("in_a") + F.col("in_b")
    mean_rank = (
        F.sum(n_tied).over(Window.partitionBy(*keys).orderBy("value"))
        - (n_tied - 1) / 2
    )

    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    std_error = F.sqrt(n_a * n_b * (n_a + n_b + 1) / 12)
    return (
        by_value.select(
            *by, "value", explode_rows(["class_a", "class_b", "in_a", "in_b"], pairs)
        )
        .withColumn("rank", mean_rank)
        .groupBy(*keys)
        .agg(
            F.sum("in_a").alias("n_a"),
            F.sum("in_b").alias("n_b"),
            F.sum(F.col("in_a") * F.col("rank")).alias("rank_sum_a"),
        )
        .withColumn("rank_sum_a", F.when(std_error > 0, F.col("rank_sum_a")))
        .withColumn(
            "z",
            F.try_divide(F.col("rank_sum_a") - n_a * (n_a + n_b + 1) / 2, std_error),
        )
        .withColumn("p_value", zero_below(normal_two_sided(F.col("z"))))
    )
