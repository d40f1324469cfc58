"""Base classes for feature pipeline stages.

Each stage is a dataclass that can be used in a ``pyspark.ml.Pipeline`` alongside built-in MLlib
stages. Subclass either base class to define a custom stage, which can then be saved with a model
and referenced by name in a JSON recipe.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer

from latewing.persistence import Storable


class FeatureTransformer(Storable, Transformer):
    """Adds columns in ``_transform``, preserving all rows and processing each independently."""

    def __post_init__(self):
        Transformer.__init__(self)


class FeatureEstimator(Storable, Estimator):
    """Fits on training flights in ``_fit`` and returns the fitted ``FeatureTransformer``."""

    def __post_init__(self):
        Estimator.__init__(self)
