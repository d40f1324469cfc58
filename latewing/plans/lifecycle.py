"""Lifecycle jobs for the final model: validation, backtesting and retraining."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing import persistence
from latewing.concurrency import run_concurrently
from latewing.features.schedule import NUMERIC_SCHEDULE_COLUMNS
from latewing.features.weather import EventWeather, Weather
from latewing.models.catalog import FINAL
from latewing.models.recipe import PREDICTION, DelayModel, NoTrainingFlights
from latewing.models.run import SUBMISSION_KEYS, score, write_submission
from latewing.operators import sampling
from latewing.operators.cleaning import complete_flights
from latewing.operators.event_weather import EVENT_WEATHER_COLUMNS
from latewing.operators.scoring import SCORES
from latewing.sources import storage
from latewing.sources.schemas import LABEL
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df, read_flights, read_schedule

_FINAL_ON_ALL_FLIGHTS = replace(FINAL, keep_holdout=False)
_FINAL_PRECOMPUTED_WEATHER = replace(
    _FINAL_ON_ALL_FLIGHTS,
    steps=tuple(step for step in FINAL.steps if step != EventWeather()),
)
_FINAL_INPUTS = ("id", LABEL, "fl_date", "origin", "dest", *NUMERIC_SCHEDULE_COLUMNS)
_DAYS_PER_WEEK = 7


def validate_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a train/test CSV split, train and save a model, and validate it on the test set.

    Alpha, predictions and metrics are null if there are too few training flights to tune a model.
    """
    output_root = storage.resolve_output_folder(spark, output_dir)
    weather = Weather.read(spark, data_dir)
    train, test = sampling.write_split(read_flights(spark, data_dir), output_root)
    train = stage(complete_flights(train).select(*_FINAL_INPUTS))
    if model := _train_tuned_model(
        _FINAL_ON_ALL_FLIGHTS.train_cleaned, train.rows, weather
    ):
        persistence.replace(spark, model, storage.join(output_root, "model"))
        return validate(storage.join(output_root, "model"), test, weather)
    null_predictions = complete_flights(test).select(
        "id", LABEL, *_literal_columns({PREDICTION: None})
    )
    return null_predictions.select(
        "*",
        _n_train_column(train.n_rows),
        *_literal_columns(dict.fromkeys(["alpha", *SCORES])),
    )


def retrain_and_resubmit(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    submission_dir: str | None = None,
    column: str = "expected_delay",
    second_delivery: str = "2019-01-01",
) -> DataFrame:
    """Train and submit twice: on the flights before ``second_delivery``, then on all flights.

    Both runs write to the same model and submission paths. Returns the submission rows from each
    run. For a single run, call ``resubmit``.
    """
    flights = read_flights(spark, data_dir)
    schedule = read_schedule(spark, data_dir)
    output_root = storage.resolve_output_folder(spark, None)
    weather = Weather.read(spark, data_dir)
    model_dir = model_dir or storage.join(output_root, "model")
    submission_dir = submission_dir or storage.join(output_root, "submission")

    def run_submission(run_no: int, available_flights: DataFrame) -> DataFrame:
        submission = resubmit(
            available_flights, schedule, weather, model_dir, submission_dir, column
        )
        return submission.select(F.lit(run_no).alias("run_no"), "*")

    first_submission = stage(
        run_submission(
            1, flights.filter(F.col("fl_date") < date.fromisoformat(second_delivery))
        )
    )
    return first_submission.rows.union(run_submission(2, flights))


def week_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the final model on the first week of each quarter, training on all earlier flights.

    Weather features do not depend on the cutoff, so they are computed once and reused.
    """
    cleaned_flights = complete_flights(read_flights(spark, data_dir))
    model_inputs = cleaned_flights.select(*_FINAL_INPUTS)
    flights = stage(
        EventWeather(Weather.read(spark, data_dir)).transform(model_inputs)
    ).rows
    flight_date = F.col("fl_date")
    quarter_start = F.trunc("fl_date", "quarter")
    cutoffs = (
        flights.filter(F.datediff(flight_date, quarter_start) < _DAYS_PER_WEEK)
        .select(quarter_start)
        .distinct()
        .collect()
    )

    def run_backtest(cutoff: date) -> tuple | None:
        model = _train_tuned_model(
            _FINAL_PRECOMPUTED_WEATHER.train_prepared,
            flights.filter(flight_date < cutoff),
        )
        if model is None:
            return None
        test_flights = flights.filter(
            (flight_date >= cutoff) & (flight_date < cutoff + timedelta(_DAYS_PER_WEEK))
        )
        n_test, *metrics = score(
            model.predict(test_flights, prepared=EVENT_WEATHER_COLUMNS)
        ).first()
        best_trial = model.regressor.best
        return (
            cutoff,
            model.n_train,
            n_test,
            best_trial.setting["alpha"],
            best_trial.mean_score,
            *metrics,
        )

    results = run_concurrently(
        spark, [partial(run_backtest, cutoff) for (cutoff,) in sorted(cutoffs)]
    )
    metrics_ddl = ", ".join(f"{name} double" for name in ("alpha", "cv_r2", *SCORES))
    schema = f"cutoff date, n_train bigint, n_test bigint, {metrics_ddl}"
    return create_literal_df(spark, filter(None, results), schema)


def validate(
    model_dir: str, flights: DataFrame, weather: Weather | None = None
) -> DataFrame:
    """Predict delays for the complete rows in ``flights`` with a saved model, without refitting.

    Each row also includes the model's training row count, its alpha and the three overall metrics.
    """
    model = persistence.load(flights.sparkSession, model_dir)
    population = complete_flights(flights).filter(model.recipe.population)
    predictions = stage(
        model.predict(population, weather).select("id", LABEL, PREDICTION)
    ).rows
    metrics = score(predictions).select(*SCORES).first().asDict()
    return predictions.select(
        "*", *_provenance_columns(model), *_literal_columns(metrics)
    )


def resubmit(
    flights: DataFrame,
    schedule: DataFrame,
    weather: Weather | None,
    model_dir: str,
    submission_dir: str,
    column: str = PREDICTION,
) -> DataFrame:
    """Retrain the final model and overwrite the saved model and submission.

    Returns the submission as read back, with the reloaded model's training row count and alpha. If
    there are too few flights to tune a model, writes nothing and returns an empty DataFrame.
    """
    spark = flights.sparkSession
    trained_model = _train_tuned_model(FINAL.train, flights, weather)
    if trained_model is None:
        alpha, prediction = _literal_columns({"alpha": None, column: None})
        return schedule.limit(0).select(
            _n_train_column(0), alpha, *SUBMISSION_KEYS, prediction
        )
    persistence.replace(spark, trained_model, model_dir)
    model = persistence.load(spark, model_dir)
    submission = write_submission(model, schedule, weather, submission_dir, column)
    return submission.select(*_provenance_columns(model), "*")


def _train_tuned_model(
    train_fn: Callable[..., DelayModel], *inputs
) -> DelayModel | None:
    """Train a model, returning None if there is no training data or no CV fold could be scored."""
    try:
        model = train_fn(*inputs)
    except NoTrainingFlights:
        return None
    return model if model.regressor.best.scores else None


def _provenance_columns(model: DelayModel) -> list[Column]:
    alpha = model.regressor.best.setting.get("alpha")
    return [_n_train_column(model.n_train), *_literal_columns({"alpha": alpha})]


def _n_train_column(n_train: int) -> Column:
    return F.lit(n_train).cast("bigint").alias("n_train")


def _literal_columns(values: dict[str, float | None]) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in values.items()]
