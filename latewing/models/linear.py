"""Least squares and ridge regression, tuned by cross-validation in a single pass.

Per-fold moments are sufficient statistics both for fitting with a fold held out and for computing
the squared error on that fold. One scan of the training data therefore replaces a fit and a
scoring job per penalty and fold.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.sql_text import double_array, quoted, sum_of, weighted_sum
from latewing.models.labels import RawDelay
from latewing.models.normal_equations import NormalEquations, Weights
from latewing.models.regressor import (
    ESTIMATE,
    FOLD,
    TARGET,
    TrainingData,
    FittedRegressor,
    Regressor,
    Trial,
)
from latewing.models.tuning import select_best_trial
from latewing.operators.lookup import join_lookup
from latewing.operators.scoring import r_squared
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df


def powers_of_ten(max_exponent: int) -> tuple[float, ...]:
    """Return a log-spaced grid of penalties from 10^-max_exponent to 10^max_exponent."""
    return tuple(
        float(f"1e{exponent}") for exponent in range(-max_exponent, max_exponent + 1)
    )


@dataclass
class Ridge(Regressor):
    """Minimizes squared errors plus alpha times squared weights; the intercept is not penalized.

    Indicators are penalized as if they were standardized. With ``tune_in_minutes`` the folds are
    scored after inverting the label transform, which takes a second scan.
    """

    alphas: tuple[float, ...] = powers_of_ten(6)
    tune_in_minutes: bool = False

    def fit(self, data: TrainingData) -> LinearModel:
        solver = NormalEquations(data)
        alphas = sorted(self.alphas)

        scores = [()]
        if len(alphas) > 1:
            validation_folds = solver.folds if len(solver.folds) > 1 else []
            fold_weights = {
                fold: solver.solve(alphas, without=fold) for fold in validation_folds
            }
            if self.tune_in_minutes:
                scores = _score_on_rows(data, fold_weights, len(alphas), data.label)
            else:
                scores = _score_on_moments(solver, fold_weights, len(alphas))
        trials = tuple(
            Trial({"alpha": a}, tuple(s)) for a, s in zip(alphas, scores, strict=True)
        )

        best_trial = select_best_trial(trials)
        [weights] = solver.solve([best_trial.setting["alpha"]])
        intercept, *coefs = weights.tolist()
        n_features = len(data.features)
        return LinearModel(
            best_trial,
            trials,
            intercept=intercept,
            weights=dict(zip(data.features, coefs[:n_features], strict=True)),
            slots=data.slots,
            slot_weights=tuple(coefs[n_features:]),
            training_r2=solver.r_squared([weights], solver.folds)[0],
        )


@dataclass
class LeastSquares(Regressor):
    """Ordinary least squares; uses the minimum-norm solution if there is no unique one."""

    def fit(self, data: TrainingData) -> LinearModel:
        return Ridge(alphas=(0.0,)).fit(data)


@dataclass
class LinearModel(FittedRegressor):
    """A fitted linear model with an intercept and a weight per named feature and indicator slot."""

    intercept: float
    weights: dict[str, float]
    slots: tuple[str, ...]
    slot_weights: tuple[float, ...]
    training_r2: float | None

    def estimate(self, df: DataFrame) -> DataFrame:
        estimate_sql = weighted_sum(self.weights, self.weights.values(), self.intercept)
        if self.slots:
            slots_sql = f"array({', '.join(map(quoted, self.slots))})"
            weight_sql = f"coalesce({double_array(self.slot_weights)}[slot], 0D)"
            estimate_sql += (
                f" + aggregate({slots_sql}, 0D, (total, slot) -> total + {weight_sql})"
            )
        return df.withColumn(ESTIMATE, F.expr(estimate_sql))


def _score_on_moments(
    solver: NormalEquations, fold_weights: Mapping[int, list[Weights]], n_settings: int
) -> list[list[float]]:
    """Return each setting's per-fold R-squared, skipping folds where it is undefined."""
    by_fold = [
        solver.r_squared(weights, [fold]) for fold, weights in fold_weights.items()
    ]
    return [
        [scores[i] for scores in by_fold if scores[i] is not None]
        for i in range(n_settings)
    ]


def _score_on_rows(
    data: TrainingData,
    fold_weights: Mapping[int, list[Weights]],
    n_settings: int,
    label: RawDelay,
) -> list[list[float]]:
    """Return each setting's per-fold R-squared after ``label.inverse``, using a single scan."""
    weights_df = create_literal_df(
        data.rows.sparkSession,
        [
            (fold, i, weights.tolist())
            for fold in fold_weights
            for i, weights in enumerate(fold_weights[fold])
        ],
        f"{FOLD} int, _setting int, _weights array<double>",
    )
    score = r_squared(F.col("actual"), F.col("predicted"))
    df = data.rows.withColumn("actual", label.inverse(F.col(TARGET)))
    scores_df = (
        join_lookup(
            df, stage(weights_df.coalesce(1)), on=[FOLD], take=["_setting", "_weights"]
        )
        .withColumn(ESTIMATE, _apply_weights(data))
        .withColumn("predicted", label.inverse(F.col(ESTIMATE)))
        .groupBy("_setting", FOLD)
        .agg(score.alias("score"))
        .dropna()
    )
    scores = [[] for _ in range(n_settings)]
    for setting, _, value in sorted(scores_df.collect()):
        scores[setting].append(value)
    return scores


def _apply_weights(data: TrainingData) -> Column:
    """Build the prediction expression from the ``Weights`` in each row's ``_weights`` column."""
    first_slot = 1 + len(data.features)
    terms = [
        f"_weights[{i}] * {quoted(name)}" for i, name in enumerate(data.features, 1)
    ]
    terms += [
        f"coalesce(_weights[{first_slot} + {quoted(name)}], 0D)" for name in data.slots
    ]
    return F.expr(sum_of(["_weights[0]", *terms]))
