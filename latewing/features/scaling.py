"""Imputation, standardization and polynomial features, using statistics computed at fit time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.features.base import FeatureEstimator, FeatureTransformer
from latewing.functions.sql_text import double, quoted
from latewing.operators.reshape import break_codegen_stage, unpivot_numeric
from latewing.operators.trends import group_moments

# With more columns per scan, the generated code is too large to JIT-compile and runs much slower.
_COLUMNS_PER_SCAN = 32


@dataclass
class Scale(FeatureEstimator):
    """Imputes nulls with the training mean, then standardizes all but the ``unscaled`` columns.

    Unlike MLlib's scaler, this uses the population standard deviation, computed after imputation.
    Constant columns are scaled to 0, and all-null columns are imputed with 0.
    """

    columns: tuple[str, ...]
    unscaled: tuple[str, ...] = ()

    def _fit(self, train_df: DataFrame) -> ScaleModel:
        means = dict.fromkeys(self.columns, 0.0)
        stddevs = {name: 0.0 for name in self.columns if name not in self.unscaled}
        n_rows = 0
        for start in range(0, len(self.columns), _COLUMNS_PER_SCAN):
            batch_cols = self.columns[start : start + _COLUMNS_PER_SCAN]
            stats_df = (
                train_df.select(unpivot_numeric(batch_cols))
                .groupBy("position")
                .agg(F.count("*").alias("n_rows"), *group_moments("value"))
            )
            for row in stats_df.collect():
                name, n_rows = batch_cols[row.position], row.n_rows
                means[name] = row.mean or 0.0
                if name in stddevs:
                    stddevs[name] = math.sqrt(row.squares / n_rows)
        return ScaleModel(means, stddevs, n_rows)


@dataclass
class ScaleModel(FeatureTransformer):
    """Imputes each fitted column in place and standardizes those listed in ``deviations``."""

    means: dict[str, float]
    deviations: dict[str, float]
    n_rows: int

    def expression(self, column: str) -> str:
        """Return the SQL expression for a column's transformed value."""
        value = f"double({quoted(column)})"
        mean = double(self.means[column])
        if column not in self.deviations:
            return f"coalesce({value}, {mean})"
        if self.deviations[column] == 0:
            return double(0)
        return (
            f"coalesce(({value} - {mean}) * {double(1 / self.deviations[column])}, 0D)"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {
            name: f"{self.expression(name)} AS {quoted(name)}" for name in self.means
        }
        return break_codegen_stage(
            df.selectExpr([exprs.get(c, quoted(c)) for c in df.columns])
        )


@dataclass
class Powers(FeatureEstimator):
    """Adds powers 1 to ``degree`` of each standardized column, as ``<column>_<power>``."""

    columns: tuple[str, ...]
    degree: int = 6

    @property
    def outputs(self) -> tuple[str, ...]:
        """The output column names."""
        return tuple(
            f"{name}_{k}" for name in self.columns for k in range(1, self.degree + 1)
        )

    def _fit(self, train_df: DataFrame) -> PowersModel:
        return PowersModel(Scale(self.columns).fit(train_df), self.degree)


@dataclass
class PowersModel(FeatureTransformer):
    """Model fitted by ``Powers``."""

    scale: ScaleModel
    degree: int

    def _transform(self, df: DataFrame) -> DataFrame:
        temp_cols = {name: f"_{name}_standardized" for name in self.scale.means}
        scaled_exprs = [
            f"{self.scale.expression(c)} AS {quoted(tmp)}"
            for c, tmp in temp_cols.items()
        ]
        power_exprs = [
            f"{' * '.join([quoted(temp_col)] * k)} AS {quoted(f'{name}_{k}')}"
            for name, temp_col in temp_cols.items()
            for k in range(1, self.degree + 1)
        ]
        return (
            df.selectExpr("*", *scaled_exprs)
            .selectExpr("*", *power_exprs)
            .drop(*temp_cols.values())
        )
