"""Base classes for regressors, with their training data and tuning results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame

from latewing.models.labels import RawDelay
from latewing.persistence import Storable

TARGET = "_target"
FOLD = "_fold"
ESTIMATE = "_estimate"


@dataclass(frozen=True)
class TrainingData:
    """Training rows with ``id``, ``FOLD``, ``TARGET``, non-null features and one-hot indices."""

    rows: DataFrame
    n_rows: int
    features: tuple[str, ...]
    slots: tuple[str, ...]
    n_slots: int
    label: RawDelay


@dataclass(frozen=True)
class Trial(Storable):
    """A hyperparameter combination and its R-squared on each fold that could be scored."""

    setting: dict
    scores: tuple[float, ...] = ()

    @property
    def mean_score(self) -> float | None:
        return fmean(self.scores) if self.scores else None


@dataclass
class FittedRegressor(Storable, ABC):
    """A regressor refitted on the full training set with the ``best`` of its ``trials``."""

    best: Trial
    trials: tuple[Trial, ...]

    @abstractmethod
    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the predicted target as the column ``ESTIMATE``."""


class Regressor(Storable, ABC):
    """A model type and its hyperparameter grid."""

    @abstractmethod
    def fit(self, data: TrainingData) -> FittedRegressor:
        """Tune by cross-validation, then refit on the full training set."""
