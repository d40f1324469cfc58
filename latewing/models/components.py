"""PCA, and a Gaussian naive Bayes classifier for evaluating how much information it retains."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.features.base import FeatureEstimator, FeatureTransformer
from latewing.functions.sql_text import double, quoted, sum_of, weighted_sum
from latewing.operators.moments import collect_moments
from latewing.operators.reshape import break_codegen_stage


@dataclass
class PrincipalComponents(FeatureEstimator):
    """Projects non-null columns onto their top principal components, adding ``pc1`` to ``pc<k>``.

    Unlike in MLlib's PCA, the scores are centered, and each component's sign is chosen so that its
    largest-magnitude loading is positive, which makes the results deterministic.
    """

    columns: tuple[str, ...]
    k: int

    def _fit(self, training_df: DataFrame) -> PrincipalComponentsModel:
        moments = collect_moments(training_df, self.columns).get(0)
        if moments is None:
            raise ValueError("Principal components need at least one row.")
        variances, eigenvectors = np.linalg.eigh(moments.scatter / moments.n)
        loadings = eigenvectors.T[::-1][: self.k]
        loadings *= np.sign(
            np.take_along_axis(loadings, np.abs(loadings).argmax(1)[:, None], 1)
        )
        return PrincipalComponentsModel(
            self.columns,
            means=tuple(moments.means.tolist()),
            loadings=tuple(map(tuple, loadings.tolist())),
            variances=tuple(variances[::-1].clip(min=0).tolist()),
        )


@dataclass
class PrincipalComponentsModel(FeatureTransformer):
    """Holds the ``loadings`` of the top components and the ``variances`` of all, largest first."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    loadings: tuple[tuple[float, ...], ...]
    variances: tuple[float, ...]

    @property
    def outputs(self) -> tuple[str, ...]:
        """The output column names."""
        return tuple(f"pc{i}" for i in range(1, len(self.loadings) + 1))

    def cumulative_shares(self) -> list[float | None]:
        """Return the cumulative explained variance ratios, all None if the total variance is 0."""
        totals = np.cumsum(self.variances)
        return (totals / totals[-1]).tolist() if totals[-1] else [None] * len(totals)

    def _transform(self, df: DataFrame) -> DataFrame:
        for name, component in zip(self.outputs, self.loadings, strict=True):
            score = weighted_sum(
                self.columns, component, -np.dot(component, self.means)
            )
            df = break_codegen_stage(df).selectExpr("*", f"{score} AS {name}")
        return break_codegen_stage(df)


@dataclass
class GaussianBayes(FeatureEstimator):
    """Adds ``predicted_label``: the most probable integer label, the smallest on ties.

    Each variance is increased by ``smoothing`` times the largest overall column variance.
    """

    columns: tuple[str, ...]
    label: str = "label"
    smoothing: float = 1e-9
    max_labels: int = 1000

    def _fit(self, training_df: DataFrame) -> GaussianBayesModel:
        stats_df = training_df.rollup(self.label).agg(
            F.grouping(self.label).alias("is_total"),
            F.count("*").alias("n"),
            F.array(*map(F.avg, self.columns)).alias("means"),
            F.array(*map(F.var_pop, self.columns)).alias("variances"),
        )
        total, *classes = stats_df.orderBy(F.desc("is_total"), self.label).take(
            self.max_labels + 2
        )
        if len(classes) > self.max_labels:
            raise ValueError(f"{self.label} has more than {self.max_labels} values.")
        # If all columns are constant, any shared variance works: only the priors affect the result.
        epsilon = self.smoothing * max(total.variances) or 1.0
        return GaussianBayesModel(
            self.columns,
            labels=tuple(row[self.label] for row in classes),
            priors=tuple(row.n / total.n for row in classes),
            means=tuple(tuple(row.means) for row in classes),
            variances=tuple(
                tuple(value + epsilon for value in row.variances) for row in classes
            ),
        )


@dataclass
class GaussianBayesModel(FeatureTransformer):
    """A fitted ``GaussianBayes`` model, with labels in ascending order."""

    columns: tuple[str, ...]
    labels: tuple[int, ...]
    priors: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    variances: tuple[tuple[float, ...], ...]

    def _transform(self, df: DataFrame) -> DataFrame:
        candidates = [
            f"struct({self._surprise(index)} AS surprise, {label} AS label)"
            for index, label in enumerate(self.labels)
        ]
        best_label = F.expr(f"array_min(array({', '.join(candidates)})).label")
        return df.withColumn("predicted_label", best_label)

    def _surprise(self, index: int) -> str:
        """Return SQL for twice a label's negative log posterior, up to a label-independent term."""
        means = self.means[index]
        variances = self.variances[index]
        constant = sum(map(math.log, variances)) - 2 * math.log(self.priors[index])
        distances = [
            f"pow({quoted(name)} - {double(mean)}, 2) / {double(variance)}"
            for name, mean, variance in zip(self.columns, means, variances, strict=True)
        ]
        return sum_of([double(constant), *distances])
