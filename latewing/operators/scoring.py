"""Evaluation metrics for delay regression and binary classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.delays import early_as_zero
from latewing.operators.ranking import with_running_totals
from latewing.operators.trends import has_multiple_values

SCORES = ("r2", "r2_early_zero", "r2_late_only")


def r_squared(actual: Column, predicted: Column) -> Column:
    """Build an aggregate for R-squared (1 - SSE / SST) over rows where both values are non-null.

    The result is negative for predictions worse than the mean, and null unless the actuals vary.
    """
    paired_actual = F.when(predicted.isNotNull(), actual)
    error = actual - predicted
    return F.when(
        has_multiple_values(paired_actual),
        1 - F.avg(error * error) / F.var_pop(paired_actual),
    )


def delay_metrics(actual: str, predicted: str) -> list[Column]:
    """Build R-squared aggregates: overall, with early arrivals clipped to 0, and late flights only."""
    y_true, y_pred = F.col(actual), F.col(predicted)
    metrics = (
        r_squared(y_true, y_pred),
        r_squared(early_as_zero(y_true), early_as_zero(y_pred)),
        r_squared(F.when(y_true > 0, y_true), y_pred),
    )
    return [metric.alias(name) for name, metric in zip(SCORES, metrics, strict=True)]


def compute_classification_metrics(
    df: DataFrame, actual: Column, score: Column, threshold: float
) -> DataFrame:
    """Return one row with ``precision``, ``recall`` and the exact ``auc``.

    Scores above ``threshold`` are predicted positive. ROC AUC is the fraction of positive-negative
    pairs ranked correctly, with ties counting as half. Undefined metrics are null.
    """
    counts = (
        df.filter(score.isNotNull())
        .groupBy(score.alias("score"))
        .agg(
            F.count_if(actual).alias("positives"),
            F.count_if(~actual).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    above_threshold = F.col("score") > threshold
    true_positives = F.sum(F.when(above_threshold, positives).otherwise(0))
    concordant_pairs = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return with_running_totals(counts, ["score"], negatives_so_far=negatives).agg(
        F.try_divide(
            true_positives, F.sum(F.when(above_threshold, positives + negatives))
        ).alias("precision"),
        F.try_divide(true_positives, F.sum(positives)).alias("recall"),
        F.try_divide(
            F.try_divide(concordant_pairs, F.sum(positives)), F.sum(negatives)
        ).alias("auc"),
    )
