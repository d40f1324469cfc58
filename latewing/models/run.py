"""Run a recipe end to end, from input tables to a saved model, metrics and a submission."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing import persistence
from latewing.features.weather import Weather
from latewing.models.labels import NORMALIZER_FOLDER, Normalized, Normalizer
from latewing.models.recipe import PREDICTION, DelayModel, Recipe
from latewing.operators.scoring import delay_metrics
from latewing.sources import storage
from latewing.sources.csv_files import read_csv, write_csv
from latewing.sources.schemas import LABEL
from latewing.sources.tables import read_flights, read_schedule, compute_tables_version

logger = logging.getLogger(__name__)

# Key columns that identify a scheduled flight in a submission.
SUBMISSION_KEYS = ("fl_date", "mkt_carrier", "mkt_carrier_fl_num", "origin", "dest")

TRAINING_TABLES = ("flights", "weather_events", "daily_weather")


class ModelRun:
    """Trains a recipe on a data folder and writes the artifacts to an output folder.

    The model is stored in ``model_dir``, by default ``model`` inside the output folder. A saved
    model is reused if its input files are unchanged; otherwise it is retrained and overwritten.
    With ``retrain=False`` it is reused regardless of the inputs, so it can be applied to other
    data.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        recipe: Recipe,
        output_dir: str | None = None,
        model_dir: str | None = None,
        weather: Weather | None = None,
        retrain: bool = True,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.recipe = recipe
        self.folder = storage.resolve_output_folder(spark, output_dir)
        self.model_dir = model_dir or storage.join(self.folder, "model")
        self.weather = weather or Weather.read(spark, data_dir)
        self.retrain = retrain

    @cached_property
    def flights(self) -> DataFrame:
        return read_flights(self.spark, self.data_dir)

    @cached_property
    def model(self) -> DelayModel:
        """The model, trained if needed. Always reloaded so validation uses the saved artifact."""
        if persistence.is_saved(self.spark, self.model_dir):
            model = persistence.load(self.spark, self.model_dir)
            if model.recipe.to_json() != self.recipe.to_json():
                raise ValueError(f"{self.model_dir} holds a model of another recipe.")
            if not self.retrain or model.trained_on == self._inputs:
                return model
            logger.warning(
                "Training %s anew, as its input has changed.", self.model_dir
            )
        persistence.replace(self.spark, self._train(), self.model_dir)
        logger.info("Saved model %s to %s", self.recipe.name, self.model_dir)
        return persistence.load(self.spark, self.model_dir)

    @cached_property
    def _inputs(self) -> str:
        return compute_tables_version(self.spark, self.data_dir, TRAINING_TABLES)

    def _train(self) -> DelayModel:
        input_version = self._inputs
        label = self.recipe.label
        if isinstance(label, Normalized):
            label = (
                load_current_normalizer(self.spark, self.data_dir, self.folder) or label
            )
        model = replace(self.recipe, label=label).train(self.flights, self.weather)
        return replace(model, recipe=self.recipe, trained_on=input_version)

    def predict_holdout(self) -> DataFrame:
        """Return each holdout flight's id, actual delay and predicted delay."""
        holdout_df = self.recipe.holdout_flights(self.flights)
        return self.model.predict(holdout_df, self.weather).select(
            "id", LABEL, PREDICTION
        )

    def validate(self) -> DataFrame:
        """Return one row with ``n_holdout`` and the three holdout metrics."""
        return score(self.predict_holdout()).withColumnRenamed("n", "n_holdout")

    def submit(self) -> DataFrame:
        """Write a prediction for every scheduled flight to CSV and return the written rows."""
        schedule = read_schedule(self.spark, self.data_dir)
        model = self.model
        path = storage.join(self.folder, "submission")
        return write_submission(model, schedule, self.weather.around(schedule), path)

    def report(self, name: str, metrics: dict) -> None:
        """Log metrics and save them to the output folder."""
        write_report(self.spark, self.folder, name, metrics)


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count ``n`` and the three evaluation metrics."""
    return predictions.agg(F.count("*").alias("n"), *delay_metrics(LABEL, PREDICTION))


def load_current_normalizer(
    spark: SparkSession, data_dir: str, folder: str
) -> Normalizer | None:
    """Load an output folder's normalizer, or return None if missing or fitted on other flights."""
    path = storage.join(folder, NORMALIZER_FOLDER)
    if not persistence.is_saved(spark, path):
        return None
    saved = persistence.load(spark, path)
    version = compute_tables_version(spark, data_dir, ["flights"])
    return saved if saved.fitted_on in (None, version) else None


def write_submission(
    model: DelayModel,
    schedule: DataFrame,
    weather: Weather | None,
    path: str,
    prediction_col: str = PREDICTION,
) -> DataFrame:
    """Write the schedule's predictions to CSV as ``prediction_col`` and read them back."""
    predictions = model.predict(schedule, weather)
    submission_df = predictions.select(
        *SUBMISSION_KEYS, F.col(PREDICTION).alias(prediction_col)
    )
    return write_schedule_rows(submission_df, schedule, path)


def write_schedule_rows(df: DataFrame, schedule: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to CSV, read it back and check that its row count matches the schedule."""
    write_csv(df, path)
    written_df = read_csv(schedule.sparkSession, path, df.schema, multiline=True)
    n_written = written_df.count()
    n_scheduled = schedule.count()
    if n_written != n_scheduled:
        raise RuntimeError(
            f"{path} has {n_written} rows for {n_scheduled} planned flights."
        )
    return written_df


def write_report(spark: SparkSession, folder: str, name: str, metrics: dict) -> None:
    """Log metrics and write them to ``<name>.json`` in ``folder``."""
    logger.info("%s: %s", name, metrics)
    with storage.replacing(spark, storage.join(folder, f"{name}.json")) as temp_path:
        storage.write_text(spark, temp_path, json.dumps(metrics, indent=2))
