"""Brute-force NumPy and pandas reference implementations of the library's computations."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd

from latewing.plans import features_sql, weather_sql
from tests.comparing import run_sql


@cache
def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result indexed by flight ID."""
    return run_sql(data_dir, sql).to_pandas().set_index("id").sort_index()


def read_arrival_delays(data_dir: str) -> np.ndarray:
    return query(data_dir, "FROM flights").arr_delay.dropna().to_numpy()


def read_delay_populations(data_dir: str) -> dict[str, np.ndarray]:
    delays = read_arrival_delays(data_dir)
    return {"all": delays, "trimmed": delays[delays < 3 * delays.std(ddof=1)]}


def build_wide_features(data_dir: str) -> pd.DataFrame:
    """Join complete flights to their unscaled schedule, weather, route and group features."""
    return query(
        data_dir,
        f"""
        FROM flights JOIN ({features_sql.SCHEDULE_TIME_FEATURES}) USING (id)
        JOIN ({weather_sql.ATTACH_EVENT_WEATHER}) USING (id)
        JOIN ({features_sql.ROUTE_MEAN_ENCODING}) USING (id)
        JOIN ({features_sql.GROUP_STATS_FEATURES}) USING (id, is_holdout)
        """,
    )


def argmax(objective, low: float, high: float) -> float:
    """Find the argmax of a unimodal function by ternary search."""
    for _ in range(70):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (left, high) if objective(left) < objective(right) else (low, right)
    return low


def fit_lognormal(x: np.ndarray) -> dict[str, float]:
    def fit(log_offset):
        loc = x.min() - math.exp(log_offset)
        mu = np.log(x - loc).mean()
        sigma = np.log(x - loc).std()
        log_likelihood = -(mu + math.log(sigma)) - (1 + math.log(2 * math.pi)) / 2
        return dict(
            shape=sigma, loc=loc, scale=math.exp(mu), mean_log_likelihood=log_likelihood
        )

    return fit(
        argmax(lambda t: fit(t)["mean_log_likelihood"], math.log(0.01), math.log(1e5))
    )


class PowerTransform:
    """Yeo-Johnson power transform fitted to ``y``, with standardized output."""

    def __init__(self, y: np.ndarray):
        mean_log = np.mean(np.sign(y) * np.log1p(abs(y)))
        self.power = argmax(
            lambda p: (p - 1) * mean_log - np.log(self._raw(y, p).std()), -4.1, 6
        )
        self.mean, self.std = (
            self._raw(y, self.power).mean(),
            self._raw(y, self.power).std(),
        )

    @staticmethod
    def _raw(y, power):
        exponent = np.where(y >= 0, power, 2 - power)
        return np.sign(y) * ((1 + abs(y)) ** exponent - 1) / exponent

    def forward(self, y):
        return (self._raw(y, self.power) - self.mean) / self.std

    def inverse(self, z):
        raw = z * self.std + self.mean
        exponent = np.where(raw >= 0, self.power, 2 - self.power)
        return np.sign(raw) * ((1 + exponent * abs(raw)) ** (1 / exponent) - 1)


def standardize(x: pd.DataFrame, train_mask=None) -> pd.DataFrame:
    """Mean-impute and standardize using the training rows (default: IDs not divisible by 5)."""
    train_mask = x.index % 5 != 0 if train_mask is None else train_mask
    x = x.astype(float).fillna(x[train_mask].mean())
    stds = x[train_mask].std(ddof=0).where(x[train_mask].nunique() > 1, np.inf)
    return (x - x[train_mask].mean()) / stds


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def scores(actual: np.ndarray, predicted: np.ndarray) -> dict[str, float]:
    return {
        "r2": r2(actual, predicted),
        "r2_early_zero": r2(actual.clip(min=0), predicted.clip(min=0)),
        "r2_late_only": r2(actual[actual > 0], predicted[actual > 0]),
    }


def fit_ridge_path(
    x: np.ndarray, y: np.ndarray, alphas
) -> list[tuple[np.ndarray, float]]:
    """Return (weights, intercept) for each alpha; alpha 0 gives the minimum-norm solution."""
    centered = x - x.mean(0)
    gram, fits = centered.T @ centered, []
    for alpha in alphas:
        if alpha:
            weights = np.linalg.solve(gram + alpha * np.eye(len(gram)), centered.T @ y)
        else:
            weights = np.linalg.lstsq(centered, y - y.mean(), rcond=1e-9)[0]
        fits.append((weights, y.mean() - x.mean(0) @ weights))
    return fits


def cross_validate_ridge(
    ids, x: np.ndarray, y: np.ndarray, alphas, inverse=np.asarray
) -> np.ndarray:
    """Return R-squared by fold and alpha, refitting the model for each combination."""
    fold_scores = []
    for fold in range(5):
        val_mask = ids // 5 % 5 == fold
        fits = fit_ridge_path(x[~val_mask], y[~val_mask], alphas)
        fold_scores.append(
            [r2(inverse(y[val_mask]), inverse(x[val_mask] @ w + b)) for w, b in fits]
        )
    return np.array(fold_scores)
