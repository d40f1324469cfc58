"""Classification jobs that predict flight cancellations and the main cause of a delay.

Flights whose id is divisible by 5 are held out, including incomplete ones. Each job saves its model
to the output folder, predicts with the reloaded model, and writes its metrics there as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing import persistence
from latewing.features.weather import Weather
from latewing.models.classifiers import Classifier, train_classifier
from latewing.models.run import SUBMISSION_KEYS, write_report, write_schedule_rows
from latewing.operators.cleaning import is_late
from latewing.operators.sampling import is_holdout
from latewing.operators.scoring import compute_classification_metrics
from latewing.sources import storage
from latewing.sources.tables import read_flights, read_schedule, write_table

# Reported delay causes, in tie-breaking order.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def cancellation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the cancellation risk of holdout flights, and write scores for scheduled flights.

    Training uses balanced class weights, so a score above 0.5 means above-average risk, not a
    likely cancellation. Scores are null unless the training data contains both classes.
    """
    flights = read_flights(spark, data_dir)
    weather = Weather.read(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir)
    is_cancelled = F.col("cancelled").eqNullSafe(1)
    label = F.when(is_cancelled, "cancelled").otherwise("flown")
    trained = train_classifier(
        flights.filter(~is_holdout()), label, weather, "binomial", True
    )
    model = _save_and_reload(spark, trained, folder)

    def score_flights(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        predictions = model.predict(df, weather, {"cancelled": "cancel_score"})
        score = F.when(F.lit(len(model.weights) == 2), F.col("cancel_score"))
        return predictions.select(*passthrough_cols, score.alias("cancel_score"))

    schedule = read_schedule(spark, data_dir)
    path = storage.join(folder, "submission")
    write_schedule_rows(score_flights(schedule, *SUBMISSION_KEYS), schedule, path)

    holdout = score_flights(flights.filter(is_holdout()), "id", "cancelled")
    holdout = holdout.withColumn("predicted_cancelled", F.col("cancel_score") > 0.5)
    holdout = write_table(holdout, folder, "holdout_predictions")
    metrics = compute_classification_metrics(
        holdout, is_cancelled, F.col("cancel_score"), threshold=0.5
    )
    write_report(spark, folder, "scores", metrics.first().asDict())
    return holdout


def delay_cause_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the main delay cause for late holdout flights with minutes attributed to a cause."""
    delay_minutes = [F.zeroifnull(f"{cause}_delay") for cause in DELAY_CAUSES]
    flights = read_flights(spark, data_dir).filter(
        is_late() & (F.greatest(*delay_minutes) > 0)
    )
    flights = flights.withColumn("main_cause", _argmax_cause(delay_minutes))
    weather = Weather.read(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir)
    training = flights.filter(~is_holdout())
    trained = train_classifier(training, F.col("main_cause"), weather, "multinomial")
    model = _save_and_reload(spark, trained, folder)

    probability_cols = {cause: f"p_{cause}" for cause in DELAY_CAUSES}
    predicted_cause = _argmax_cause(list(map(F.col, probability_cols.values()))).alias(
        "predicted_cause"
    )
    predictions = model.predict(flights.filter(is_holdout()), weather, probability_cols)
    holdout = predictions.select(
        "id", "main_cause", predicted_cause, *probability_cols.values()
    )
    holdout = write_table(holdout, folder, "holdout_predictions")

    counts = holdout.dropna().groupBy("main_cause", "predicted_cause").count().collect()
    confusion_matrix = {
        actual: dict.fromkeys(DELAY_CAUSES, 0) for actual in DELAY_CAUSES
    }
    for actual, predicted, n in counts:
        confusion_matrix[actual][predicted] = n
    n_correct = sum(confusion_matrix[c][c] for c in DELAY_CAUSES)
    n_predicted = sum(n for *_, n in counts)
    accuracy = n_correct / n_predicted if n_predicted else None
    write_report(
        spark,
        folder,
        "scores",
        {"accuracy": accuracy, "actual_by_predicted": confusion_matrix},
    )
    return holdout


def _argmax_cause(values: list[Column]) -> Column:
    """Return the delay cause with the largest value, or null if all values are null."""
    largest = F.greatest(*values)
    return F.coalesce(
        *(F.when(v == largest, c) for c, v in zip(DELAY_CAUSES, values, strict=True))
    )


def _save_and_reload(spark: SparkSession, model: Classifier, folder: str) -> Classifier:
    persistence.replace(spark, model, storage.join(folder, "model"))
    return persistence.load(spark, storage.join(folder, "model"))
