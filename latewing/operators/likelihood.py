"""Maximum-likelihood fits, run as Spark jobs over a frequency table.

Both fits have one free parameter once the others are solved for. Each grid search pass scores all
candidates in one aggregation, and the next pass refines the grid around the best candidate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.delays import yeo_johnson
from latewing.operators import frequencies as freq
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df

_GRID_POINTS = 257
_SEARCH_PASSES = 2

# Search range for min(value) - loc in a log-normal fit; the likelihood is unbounded at a gap of 0.
_GAP_RANGE = (0.01, 100_000)
# Maximum distance of the Yeo-Johnson power from 1 (the identity), so squared values don't overflow.
_POWER_SEARCH_BOUND = 40


def fit_lognormal(counts: DataFrame, by: str) -> DataFrame:
    """Fit ``shape``, ``loc`` and ``scale`` for each of a small number of groups in column ``by``.

    The parameters are null for a group with fewer than three distinct values.
    """
    loc = F.col("least") - F.exp("candidate")
    distance = F.col("center") - loc
    # ln(value - loc) minus a constant, which preserves precision when loc is far from the values.
    shifted_log = F.log1p((F.col("value") - F.col("center")) / distance)
    mu = freq.mean(shifted_log) + F.log(F.first(distance))
    sigma = freq.stddev(shifted_log, ddof=0)
    log_likelihood = -(mu + F.log(sigma)) - (1 + math.log(2 * math.pi)) / 2
    result_exprs = {
        "shape": sigma,
        "loc": F.first(loc),
        "scale": F.exp(mu),
        "mean_log_likelihood": log_likelihood,
    }
    low, high = map(math.log, _GAP_RANGE)
    return _fit(counts, by, log_likelihood, (low, high), result_exprs, min_distinct=3)


def fit_yeo_johnson(counts: DataFrame, by: str) -> DataFrame:
    """Fit the Yeo-Johnson power that brings each group closest to a normal distribution.

    The parameters are null for a group with fewer than two distinct values.
    """
    value = F.col("value")
    power = 1 + F.sinh("candidate")
    center = yeo_johnson(F.col("center"), power)
    shifted = yeo_johnson(value, power) - center
    jacobian_term = freq.mean(F.signum(value) * F.log1p(F.abs(value)))
    log_likelihood = (power - 1) * jacobian_term - F.log(freq.stddev(shifted, ddof=0))
    result_exprs = {
        "power_lambda": power,
        "transformed_mean": freq.mean(shifted) + F.first(center),
        "transformed_std": freq.stddev(shifted, ddof=0),
    }
    bound = math.asinh(_POWER_SEARCH_BOUND)
    return _fit(
        counts, by, log_likelihood, (-bound, bound), result_exprs, min_distinct=2
    )


def _fit(
    counts: DataFrame,
    by: str,
    log_likelihood: Column,
    bounds: tuple[float, float],
    result_exprs: Mapping[str, Column],
    min_distinct: int,
) -> DataFrame:
    """Return each group's ``n`` and ``result_exprs`` at the maximum-likelihood ``candidate``."""
    staged = stage(counts).rows
    summary_df = staged.groupBy(by).agg(
        freq.count().alias("n"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("least"),
        freq.mean().alias("center"),
    )
    group_stats = {row[by]: row for row in summary_df.collect()}

    def evaluate(
        grids: Mapping[str, np.ndarray], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        rows = [
            (name, group_stats[name].least, group_stats[name].center, float(candidate))
            for name, grid in grids.items()
            for candidate in grid
        ]
        schema = f"{by} string, least double, center double, candidate double"
        return (
            staged.join(
                F.broadcast(create_literal_df(counts.sparkSession, rows, schema)), by
            )
            .groupBy(by, "candidate")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )

    brackets = {
        name: bounds
        for name, row in group_stats.items()
        if row.n_distinct >= min_distinct
    }
    best_candidates = {}
    for _ in range(_SEARCH_PASSES):
        grids = {
            name: np.linspace(*bracket, _GRID_POINTS)
            for name, bracket in brackets.items()
        }
        score_rows = evaluate(grids, {"score": log_likelihood}).collect()
        scores = {(row[by], row.candidate): row.score for row in score_rows}
        for name, grid in grids.items():
            grid_scores = np.array(
                [scores[name, candidate] for candidate in grid], dtype=float
            )
            brackets[name], peak = _interpolate_peak(grid, grid_scores)
            best_candidates[name] = np.array([peak])

    sizes = [(name, row.n) for name, row in group_stats.items()]
    sizes_df = create_literal_df(counts.sparkSession, sizes, f"{by} string, n bigint")
    return sizes_df.join(evaluate(best_candidates, result_exprs), by, "left").drop(
        "candidate"
    )


def _interpolate_peak(
    grid: np.ndarray, scores: np.ndarray
) -> tuple[tuple[float, float], float]:
    """Return the bracket around the best grid point and the parabolically interpolated peak."""
    index = int(np.argmax(np.where(np.isfinite(scores), scores, -np.inf)))
    left = max(index - 1, 0)
    right = min(index + 1, len(grid) - 1)
    peak = grid[index]
    curvature = scores[left] - 2 * scores[index] + scores[right]
    if left < index < right and -np.inf < curvature < 0:
        peak += (
            (grid[right] - grid[index])
            * (scores[left] - scores[right])
            / (2 * curvature)
        )
    return (grid[left], grid[right]), peak
