"""Logistic models that tell a flight's class from its schedule and the weather at both ends."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.features.scaling import Scale
from latewing.features.schedule import NUMERIC_SCHEDULE_COLUMNS
from latewing.features.weather import EventWeather, Weather
from latewing.functions.sql_text import quoted, weighted_sum
from latewing.models.recipe import FeatureModel
from latewing.operators.event_weather import EVENT_WEATHER_COLUMNS
from latewing.persistence import Storable
from latewing.sources.staging import cached

FEATURES = (*NUMERIC_SCHEDULE_COLUMNS, *EVENT_WEATHER_COLUMNS)

_MAX_ITERATIONS = 1000
_ROWS_PER_TASK = 2_000_000


@dataclass
class Classifier(Storable):
    """For each class seen in training, an intercept followed by a weight per feature."""

    features: FeatureModel
    weights: dict[str, tuple[float, ...]]

    def predict(
        self, flights: DataFrame, weather: Weather, outputs: dict[str, str]
    ) -> DataFrame:
        """Add the probability of each class in ``outputs`` under the name given there.

        It is 0 for a class that training never saw, and null if there was nothing to train on.
        """
        if not self.weights:
            return flights.withColumns(
                dict.fromkeys(outputs.values(), F.lit(None).cast("double"))
            )
        # As columns of their own, those that the caller drops are neither read nor shuffled.
        carried = {
            quoted(name): f"_carried_{at}" for at, name in enumerate(flights.columns)
        }
        inputs = flights.selectExpr(
            *_inputs(flights), *map(" AS ".join, carried.items())
        )
        margins = [
            weighted_sum(FEATURES, own[1:], own[0]) for own in self.weights.values()
        ]
        rated = self.features.transform(inputs, weather).selectExpr(
            *carried.values(), f"array({', '.join(margins)}) AS margins"
        )
        odds = {
            name: F.exp(F.col("margins")[index] - F.array_max("margins"))
            for index, name in enumerate(self.weights)
        }
        total = sum(odds.values())
        shares = [
            (odds.get(name, 0) / total).alias(output)
            for name, output in outputs.items()
        ]
        own = [F.expr(f"{copy} AS {name}") for name, copy in carried.items()]
        return rated.select(*own, *shares)


def train_classifier(
    flights: DataFrame,
    label: Column,
    weather: Weather,
    family: str,
    balanced: bool = False,
) -> Classifier:
    """Minimize the summed log losses of a text ``label`` plus half the squared weights.

    The ``binomial`` family has one set of weights for two classes, the ``multinomial`` one a set
    per class. If ``balanced``, flights are weighted so that every class counts the same.
    """
    labelled = flights.select(*_inputs(flights), label.alias("class"))
    with cached(
        EventWeather(weather).transform(labelled).select(*FEATURES, "class")
    ) as table:
        features = FeatureModel((EventWeather(),), Scale(FEATURES).fit(table))
        counts = dict(sorted(table.groupBy("class").count().collect()))
        neutral = dict.fromkeys(counts, (0.0,) * (1 + len(FEATURES)))
        if len(counts) < 2:
            return Classifier(features, neutral)

        n = sum(counts.values())
        index = (F.array_position(F.lit(list(counts)), F.col("class")) - 1).cast("int")
        class_weights = [
            n / (len(counts) * own) if balanced else 1.0 for own in counts.values()
        ]
        examples = features.scale.transform(table).select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            index.alias("label"),
            F.get(F.lit(class_weights), index).alias("weight"),
        )
        # Every task reports back in each of hundreds of passes, so there are few and full ones.
        n_cores = flights.sparkSession.sparkContext.defaultParallelism
        examples = examples.coalesce(max(n_cores, math.ceil(n / _ROWS_PER_TASK)))
        # MLlib averages the losses, so the penalty is divided by their total weight too.
        model = LogisticRegression(
            family=family,
            weightCol="weight",
            regParam=1 / n,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-8,
        ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The weights did not converge in {_MAX_ITERATIONS} iterations."
        )

    rows = zip(
        model.interceptVector, model.coefficientMatrix.toArray().tolist(), strict=True
    )
    fitted = [(float(intercept), *weights) for intercept, weights in rows]
    return Classifier(features, neutral | dict(zip(reversed(counts), reversed(fitted))))


def _inputs(flights: DataFrame) -> list[str]:
    """What the features are made of, and any id: without one, a salted join reads every column."""
    return [
        *{"id"}.intersection(flights.columns),
        "fl_date",
        "origin",
        "dest",
        *NUMERIC_SCHEDULE_COLUMNS,
    ]
