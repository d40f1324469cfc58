"""Training configurations (recipes) and the fitted delay models they produce."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.features.history import GroupMeanModel, GroupStatsModel
from latewing.features.indicators import OneHotModel
from latewing.features.scaling import PowersModel, Scale, ScaleModel
from latewing.features.schedule import DecimalHours
from latewing.features.weather import Weather, WeatherTransformer, bind_weather
from latewing.functions.sql_text import quoted
from latewing.models.labels import RawDelay
from latewing.models.regressor import (
    ESTIMATE,
    FOLD,
    TARGET,
    TrainingData,
    FittedRegressor,
    Regressor,
)
from latewing.operators import cleaning, sampling
from latewing.operators.reshape import break_codegen_stage
from latewing.persistence import Storable, from_document, to_document
from latewing.sources.schemas import LABEL, SCHEDULE_COLUMNS
from latewing.sources.staging import kept

PREDICTION = "predicted_delay"

_DELAY, _USED = "_delay", "_used"
_METADATA_COLUMNS = ("id", _DELAY, _USED)

# These steps leave existing columns unchanged, and no weather step reads the columns they add.
_WIDENING_STEPS = (DecimalHours, GroupMeanModel, GroupStatsModel, PowersModel)


class NoTrainingFlights(ValueError):
    """Raised when a recipe's filters leave no training rows."""


@dataclass
class Recipe(Storable):
    """The full configuration for training a model.

    Attributes:
        name: the name used to save and list the model.
        regressor: the model type and its hyperparameter grid.
        steps: feature steps or other MLlib stages, applied in order to the schedule columns.
        features: the numeric columns to use; by default all but identifiers and ``exclude``.
            The indicators of a ``OneHot`` step are always used.
        exclude: columns to exclude from the features.
        standardize: whether to standardize the features, other than those in ``unscaled``.
            Nulls are always imputed with the training mean, so every flight gets a prediction.
        label: the target that the regressor is trained to predict.
        population: a SQL predicate on complete flights, applied to both training and holdout sets.
        fit_on: a SQL predicate on the output of the steps that filters the regressor's rows.
        keep_holdout: whether to exclude the holdout flights from training. Disable this if the
            model will be validated on another table.
    """

    name: str
    regressor: Regressor
    steps: tuple = ()
    features: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    standardize: bool = True
    unscaled: tuple[str, ...] = ()
    label: RawDelay = field(default_factory=RawDelay)
    population: str = "true"
    fit_on: str = "true"
    keep_holdout: bool = True

    @staticmethod
    def from_json(text: str) -> Recipe:
        """Deserialize a recipe from the ``to_json`` format, using defaults for omitted fields."""
        return from_document({**json.loads(text), "kind": "Recipe"})

    def to_json(self) -> str:
        """Serialize the recipe to JSON."""
        return json.dumps(to_document(self), indent=2)

    def training_flights(self, flights: DataFrame) -> DataFrame:
        """Return this recipe's training set."""
        select_rows = (
            sampling.training_flights
            if self.keep_holdout
            else cleaning.complete_flights
        )
        return select_rows(flights).filter(self.population)

    def holdout_flights(self, flights: DataFrame) -> DataFrame:
        """Return this recipe's holdout set."""
        return sampling.holdout_flights(flights).filter(self.population)

    def fit_features(
        self, flights: DataFrame, weather: Weather | None = None
    ) -> FeatureModel:
        """Fit the feature pipeline on the training flights, without fitting a regressor."""
        return self._scale(*self._build(self._known(flights), weather))

    def train(self, flights: DataFrame, weather: Weather | None = None) -> DelayModel:
        """Clean the flights, fit the feature pipeline, then tune and refit the regressor."""
        return self._train(flights, self._known(flights), weather)

    def train_cleaned(
        self, train_df: DataFrame, weather: Weather | None = None
    ) -> DelayModel:
        """Train on all rows of a DataFrame that has only the id, label and required columns."""
        return self._train(train_df, train_df, weather)

    def train_prepared(self, train_df: DataFrame) -> DelayModel:
        """Train on all rows of a DataFrame that is already cleaned and cheap to rescan.

        It must contain the id, the label and the inputs of the steps and features. This lets
        several models share columns that are expensive to compute.
        """
        return self._fit(self.label.fit(train_df), *self._build(train_df, None))

    def _train(
        self, flights: DataFrame, train_df: DataFrame, weather: Weather | None
    ) -> DelayModel:
        tasks = [
            partial(self.label.fit, flights),
            partial(self._build, train_df, weather),
        ]
        label, (steps, features_df) = run_concurrently(flights.sparkSession, tasks)
        with kept(features_df) as persisted_df:
            return self._fit(label, steps, persisted_df)

    def _known(self, flights: DataFrame) -> DataFrame:
        return cleaning.select_pre_departure_columns(self.training_flights(flights))

    def _fit(self, label: RawDelay, steps: tuple, df: DataFrame) -> DelayModel:
        if not label.is_defined:
            raise ValueError(
                f"The delays vary too little for the label of recipe {self.name!r}."
            )
        features = self._scale(steps, df)
        filtered_df = df.filter(_USED)
        n_rows = features.scale.n_rows if self.fit_on == "true" else filtered_df.count()
        if not n_rows:
            raise NoTrainingFlights(
                f"Recipe {self.name!r} has no flights to learn from."
            )
        train_df = features.scale.transform(filtered_df).withColumns(
            {FOLD: sampling.fold(), TARGET: label.forward(F.col(_DELAY))}
        )
        data = TrainingData(
            train_df, n_rows, features.names, *_indicators(steps), label
        )
        return DelayModel(self, features, label, self.regressor.fit(data), n_rows)

    def _build(
        self, train_df: DataFrame, weather: Weather | None
    ) -> tuple[tuple, DataFrame]:
        """Return the fitted steps and the training rows, projected to the regressor's columns."""
        stages = bind_weather(self.steps, weather)
        tasks = [partial(Pipeline(stages=stages).fit, train_df)]
        tasks += [
            stage.lookup for stage in stages if isinstance(stage, WeatherTransformer)
        ]
        fitted, *_ = run_concurrently(train_df.sparkSession, tasks)

        # Prevent target leakage: steps may fit on the label, but reading it in transform must fail.
        unlabeled_df = train_df.withColumnRenamed(LABEL, _DELAY)
        df = _apply_steps(fitted.stages, unlabeled_df).withColumn(
            _USED, F.expr(self.fit_on)
        )
        slots, _ = _indicators(fitted.stages)
        candidates = cleaning.drop_columns(df, [*self.exclude, *slots])
        selected = (
            cleaning.get_numeric_features(candidates)
            if self.features is None
            else self.features
        )
        names = [name for name in selected if name not in self.exclude]
        if not names:
            raise ValueError(
                f"Recipe {self.name!r} needs at least one numeric feature."
            )
        return tuple(fitted.stages), cleaning.keep_columns(
            df, [*_METADATA_COLUMNS, *slots, *names]
        )

    def _scale(self, steps: tuple, df: DataFrame) -> FeatureModel:
        slots, _ = _indicators(steps)
        names = tuple(
            name for name in df.columns if name not in (*_METADATA_COLUMNS, *slots)
        )
        scaler = Scale(names, self.unscaled if self.standardize else names)
        return FeatureModel(steps, scaler.fit(df))


@dataclass
class FeatureModel(Storable):
    """A recipe's fitted feature pipeline, including imputation and scaling."""

    steps: tuple[Transformer, ...]
    scale: ScaleModel

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the numeric feature columns."""
        return tuple(self.scale.means)

    @property
    def width(self) -> int:
        """The total number of numeric features and one-hot indicators."""
        return len(self.names) + _indicators(self.steps)[1]

    def transform(
        self, flights: DataFrame, weather: Weather | None = None
    ) -> DataFrame:
        """Add the feature columns, overwriting any input columns with the same names."""
        return self.scale.transform(
            _apply_steps(bind_weather(self.steps, weather), flights)
        )


@dataclass
class DelayModel(Storable):
    """A model trained from a recipe, with all the state needed for inference.

    ``trained_on`` is the version of the input tables, if the model was trained from a data folder.
    """

    recipe: Recipe
    features: FeatureModel
    label: RawDelay
    regressor: FittedRegressor
    n_fitted: int
    trained_on: str | None = None

    @property
    def n_train(self) -> int:
        """The number of flights used to fit the feature pipeline."""
        return self.features.scale.n_rows

    def predict(
        self,
        flights: DataFrame,
        weather: Weather | None = None,
        prepared: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``predicted_delay`` in minutes to historical, scheduled or streaming flights.

        The steps use only the schedule columns and any precomputed features listed in
        ``prepared``. All input columns pass through unchanged.
        """
        aliases = {name: quoted(f"_carried_{name}") for name in flights.columns}
        columns = [
            name for name in ("id", *SCHEDULE_COLUMNS, *prepared) if name in aliases
        ]
        inputs = flights.selectExpr(
            *columns, *(f"{quoted(n)} AS {a}" for n, a in aliases.items())
        )
        predictions = self.regressor.estimate(self.features.transform(inputs, weather))
        return predictions.withColumn(
            PREDICTION, self.label.inverse(F.col(ESTIMATE))
        ).selectExpr(
            *(f"{alias} AS {quoted(name)}" for name, alias in aliases.items()),
            PREDICTION,
        )


def _apply_steps(steps: Sequence[Transformer], flights: DataFrame) -> DataFrame:
    """Apply fitted steps. Weather joins may shuffle, so they move ahead of row-widening steps."""
    ordered = []
    for step in steps:
        i = len(ordered)
        while (
            isinstance(step, WeatherTransformer)
            and i
            and isinstance(ordered[i - 1], _WIDENING_STEPS)
        ):
            i -= 1
        ordered.insert(i, step)
    return break_codegen_stage(PipelineModel(ordered).transform(flights))


def _indicators(steps: Sequence[Transformer]) -> tuple[tuple[str, ...], int]:
    """Return the one-hot index columns and the number of indicators that the steps produce."""
    encoders = [step for step in steps if isinstance(step, OneHotModel)]
    if len(encoders) > 1:
        raise ValueError("Put all category columns of a recipe into one OneHot step.")
    return (encoders[0].outputs, encoders[0].width) if encoders else ((), 0)
