"""Tail probabilities of the distributions used in hypothesis tests.

The special functions come from Apache Commons Math, which is bundled with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST_P_VALUE = 1e-9

_SERIES_TERMS = 6


def normal_cdf(z: Column) -> Column:
    """Return P(Z <= z) for a standard normal Z.

    This expression cannot be nested in an aggregate; select it as a column first.
    """
    return _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return 2 * normal_cdf(-F.abs(z))


def f_upper_tail(f: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(F >= f) for the given between-group and within-group degrees of freedom."""
    x = F.try_divide(dof_within, dof_within + dof_between * f)
    return _call_special_function(
        "Beta", "regularizedBeta", x, dof_within / 2, dof_between / 2
    )


def kolmogorov_upper_tail(ks_statistic: Column, n: Column) -> Column:
    """Return the asymptotic upper-tail probability of a Kolmogorov-Smirnov statistic."""
    x = ks_statistic * F.sqrt(n)
    terms = range(1, _SERIES_TERMS + 1)
    # Two equivalent series: one converges quickly for x >= 1, the other for x < 1.
    p_large_x = 2 * sum((-1) ** (k - 1) * F.exp(-2 * k * k * x * x) for k in terms)
    theta = sum(F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * x * x)) for k in terms)
    p_small_x = 1 - math.sqrt(2 * math.pi) / x * theta
    return F.when(x >= 1, p_large_x).when(x > 0, p_small_x).when(x == 0, 1.0)


def zero_below(value: Column, threshold: float = SMALLEST_P_VALUE) -> Column:
    """Replace values below ``threshold`` with 0, treating them as negligible."""
    return F.when(value < threshold, 0.0).otherwise(value)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))
