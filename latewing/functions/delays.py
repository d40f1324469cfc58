"""Transformations for delays measured in minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-12


def early_as_zero(delay: Column) -> Column:
    """Clip negative delays (early arrivals) to zero, preserving nulls."""
    return F.when(delay < 0, 0.0).otherwise(delay)


def yeo_johnson(value: Column, power: Column) -> Column:
    """Apply the Yeo-Johnson (2000) power transform, which supports negative values."""
    return F.when(value >= 0, _boxcox1p(value, power)).otherwise(
        -_boxcox1p(-value, 2 - power)
    )


def inverse_yeo_johnson(value: Column, power: Column) -> Column:
    """Invert ``yeo_johnson``, returning null for values outside the transform's range."""
    return F.when(value >= 0, _inverse_boxcox1p(value, power)).otherwise(
        -_inverse_boxcox1p(-value, 2 - power)
    )


def _boxcox1p(value: Column, power: Column) -> Column:
    """Compute ((1 + value) ^ power - 1) / power, or its limit log1p(value) for power near 0."""
    log_value = F.log1p(value)
    return F.when(F.abs(power) < _EPSILON, log_value).otherwise(
        F.expm1(power * log_value) / power
    )


def _inverse_boxcox1p(value: Column, power: Column) -> Column:
    log_value = F.when(F.abs(power) < _EPSILON, value).otherwise(
        F.log1p(power * value) / power
    )
    return F.expm1(log_value)
