"""Test both logistic regression jobs against a NumPy implementation of Newton's method."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from latewing.features.weather import Weather
from latewing.models.classifiers import FEATURES, train_classifier
from latewing.plans import classifiers, weather_sql
from latewing.plans.classifiers import DELAY_CAUSES
from latewing.sources.staging import cached
from tests import brute_force, samples
from tests.comparing import to_pandas_sorted_by_id, get_physical_plan, rows


def read_flights_with_weather(data_dir):
    sql = f"FROM flights JOIN ({weather_sql.ATTACH_EVENT_WEATHER}) USING (id)"
    return brute_force.query(data_dir, sql)


def compute_holdout_probabilities(flights, one_hot_labels, sample_weights, n_free):
    """Return holdout probabilities at the exact optimum, fitting only the first ``n_free`` classes."""
    is_train = flights.index % 5 != 0
    x = np.c_[np.ones(len(flights)), brute_force.standardize(flights[list(FEATURES)])]
    penalty = np.tile(np.r_[1e-9, np.ones(len(FEATURES))], n_free)
    theta = np.zeros((one_hot_labels.shape[1], x.shape[1]))
    weighted_xt = x.T * sample_weights * is_train
    for _ in range(60):
        p = np.exp(x @ theta.T)
        p /= p.sum(axis=1, keepdims=True)
        gradient = (weighted_xt @ (p - one_hot_labels)).T[
            :n_free
        ].ravel() + penalty * theta[:n_free].ravel()
        free_classes = range(n_free)
        blocks = [
            [weighted_xt * p[:, a] * ((a == b) - p[:, b]) @ x for b in free_classes]
            for a in free_classes
        ]
        hessian = np.block(blocks) + np.diag(penalty)
        theta[:n_free] -= 0.5 * np.linalg.solve(hessian, gradient).reshape(n_free, -1)
    return p[~is_train]


def test_cancellation_model_matches_numpy(spark, messy_dir, tmp_path):
    flights = read_flights_with_weather(messy_dir)
    cancelled = (flights.cancelled == 1).to_numpy()
    is_train = flights.index % 5 != 0
    cancel_rate = cancelled[is_train].mean()
    sample_weights = 0.5 / np.where(cancelled, cancel_rate, 1 - cancel_rate)
    expected = compute_holdout_probabilities(
        flights, np.c_[cancelled, ~cancelled], sample_weights, 1
    )[:, 0]

    result = to_pandas_sorted_by_id(
        classifiers.cancellation_model(spark, messy_dir, str(tmp_path))
    )
    assert list(result.id) == list(flights.index[~is_train])
    np.testing.assert_allclose(result.cancel_score, expected, atol=2e-4)
    actual = result.cancelled == 1
    predicted = result.predicted_cancelled
    score = result.cancel_score
    assert predicted.equals(score > 0.5)
    concordance = np.sign(
        np.subtract.outer(score[actual].to_numpy(), score[~actual].to_numpy())
    )
    expected_metrics = {
        "precision": actual[predicted].mean(),
        "recall": predicted[actual].mean(),
    }
    reported = json.loads((tmp_path / "scores.json").read_text())
    assert reported == pytest.approx(
        {**expected_metrics, "auc": (1 + concordance.mean()) / 2}
    )
    submission = spark.read.csv(str(tmp_path / "submission"), header=True)
    n_scheduled = len(samples.read_rows(messy_dir, "flight_schedule"))
    assert (
        submission.where("double(cancel_score) BETWEEN 0 AND 1").count() == n_scheduled
    )


def test_delay_cause_model_matches_numpy(spark, messy_dir, tmp_path):
    flights = read_flights_with_weather(messy_dir)
    delay_minutes = flights[[f"{cause}_delay" for cause in DELAY_CAUSES]].fillna(0)
    has_delay_cause = (flights.arr_delay > 0) & (delay_minutes.max(axis=1) > 0)
    flights, causes = flights[has_delay_cause], delay_minutes[
        has_delay_cause
    ].to_numpy().argmax(axis=1)
    expected = compute_holdout_probabilities(flights, np.eye(5)[causes], 1, 5)

    result = to_pandas_sorted_by_id(
        classifiers.delay_cause_model(spark, messy_dir, str(tmp_path))
    )
    assert list(result.main_cause) == [
        DELAY_CAUSES[i] for i in causes[flights.index % 5 == 0]
    ]
    np.testing.assert_allclose(result.iloc[:, 3:], expected, atol=5e-4)
    assert list(result.predicted_cause) == [
        name[2:] for name in result.iloc[:, 3:].idxmax(axis=1)
    ]
    reported = json.loads((tmp_path / "scores.json").read_text())
    assert reported["accuracy"] == (result.main_cause == result.predicted_cause).mean()


@pytest.mark.parametrize(
    "ids, predicted", [([5], (None,) * 6), ([1, 5], ("weather", 0, 1, 0, 0, 0))]
)
def test_handles_single_class_or_empty_training_set(spark, tmp_path, ids, predicted):
    flights = [
        samples.make_flight(id, arr_delay=20, weather_delay=10, nas_delay=10)
        for id in ids
    ]
    data_dir = samples.write_tables(tmp_path, flights=flights)
    assert rows(classifiers.cancellation_model(spark, data_dir)) == [(5, 0, None, None)]
    assert rows(classifiers.delay_cause_model(spark, data_dir)) == [
        (5, "weather", *predicted)
    ]


def test_fit_coalesces_excess_input_partitions(spark, monkeypatch):
    partition_counts = []
    original_fit = LogisticRegression._fit

    def spy_fit(estimator, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "_fit", spy_fit)
    n_cores = spark.sparkContext.defaultParallelism
    flights = samples.table(
        spark, "flights", [samples.make_flight(n, distance=n) for n in range(300)]
    )
    label = F.expr("if(distance + id % 7 * 20 > 200, 'far', 'near')")
    empty_weather = Weather(samples.table(spark, "weather_events", []))
    single_partition_weights, multi_partition_weights = (
        train_classifier(
            flights.repartition(n), label, empty_weather, "multinomial"
        ).weights
        for n in (1, 5 * n_cores)
    )
    assert partition_counts == [1, n_cores]
    assert multi_partition_weights["far"] == pytest.approx(
        single_partition_weights["far"], abs=1e-6
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_shuffled_weather_join_prunes_unused_columns(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "latewing.models.classifiers.cached",
        lambda df: plans.append(get_physical_plan(df)) or cached(df),
    )
    flight_rows = [samples.make_flight(id, distance=id) for id in range(20)]
    events = [samples.make_weather_event("2019-06-01 10:00", "2019-06-01 11:00")]
    data_dir = samples.write_tables(
        tmp_path, flights=flight_rows, weather_events=events
    )
    flights = spark.read.parquet(f"{data_dir}/flights.parquet")
    weather = Weather.read(spark, data_dir)
    label = F.expr("if(distance < 10, 'near', 'far')")
    model = train_classifier(flights, label, weather, "binomial")
    scored = model.predict(flights, weather, {"far": "chance"})
    assert scored.columns == [*flights.columns, "chance"]
    predictions = scored.selectExpr("id", "chance > 0.5 AS is_far")
    for plan in (*plans, get_physical_plan(predictions)):
        assert "ShuffledHashJoin" in plan and "mkt_carrier" not in plan
    assert rows(predictions) == [(id, id >= 10) for id in range(20)]
