"""Label transforms that map delays to training targets, and predictions back to minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.delays import early_as_zero, inverse_yeo_johnson, yeo_johnson
from latewing.operators.frequencies import count_values
from latewing.operators.likelihood import fit_yeo_johnson
from latewing.persistence import Storable
from latewing.sources.schemas import LABEL

# Subfolder of the output folder that holds the normalizer shared between jobs.
NORMALIZER_FOLDER = "normalizer"


@dataclass
class RawDelay(Storable):
    """The identity transform, and the base class for other label transforms."""

    def fit(self, flights: DataFrame) -> RawDelay:
        """Return the transform fitted on the flights."""
        return self

    @property
    def is_defined(self) -> bool:
        """Whether the transform is defined for every delay."""
        return True

    def forward(self, delay: Column) -> Column:
        """Convert a delay to a training target."""
        return delay

    def inverse(self, target: Column) -> Column:
        """Convert a predicted target back to minutes."""
        return target


@dataclass
class Lateness(RawDelay):
    """Clips the delay at zero, so early arrivals count as on time."""

    def forward(self, delay: Column) -> Column:
        return early_as_zero(delay)


@dataclass
class Normalized(RawDelay):
    """Fits a Yeo-Johnson transform and scaling that make delays approximately standard normal.

    The three parameters describe the overall delay distribution, so they are fitted on every
    reported delay rather than on one recipe's training flights.
    """

    def fit(self, flights: DataFrame) -> Normalizer:
        counts = count_values(
            flights.withColumn("label", F.lit(LABEL)), LABEL, ["label"]
        )
        params = fit_yeo_johnson(counts, "label").drop("label").first()
        return (
            Normalizer(**params.asDict()) if params else Normalizer(0, None, None, None)
        )


@dataclass
class Normalizer(RawDelay):
    """A fitted ``Normalized`` transform.

    Its parameters and outputs are null if it was fitted on fewer than two distinct delays.
    ``fitted_on`` is the version of the flights table, if it was fitted from a data folder.
    """

    n: int
    power_lambda: float | None
    transformed_mean: float | None
    transformed_std: float | None
    fitted_on: str | None = None

    @property
    def is_defined(self) -> bool:
        return self.power_lambda is not None

    def forward(self, delay: Column) -> Column:
        power, mean, std = self._parameters()
        return (yeo_johnson(delay, power) - mean) / std

    def inverse(self, target: Column) -> Column:
        power, mean, std = self._parameters()
        return inverse_yeo_johnson(target * std + mean, power)

    def _parameters(self) -> list[Column]:
        values = (self.power_lambda, self.transformed_mean, self.transformed_std)
        return [F.lit(value).cast("double") for value in values]
