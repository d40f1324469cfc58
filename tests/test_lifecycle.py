"""Tests for final model validation, retraining and backtesting, and job reruns in one directory."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.features.weather import EventWeather
from latewing.models.recipe import Recipe
from latewing.operators.event_weather import EVENT_WEATHER_COLUMNS
from latewing.plans import (
    delay_shape,
    evaluation,
    ingestion,
    lifecycle,
    linear_models,
    weather,
)
from latewing.sources.csv_files import read_csv_text, write_csv
from tests import brute_force, samples
from tests.comparing import assert_same_table, to_pandas_sorted_by_id, rows


def final_model(wide_pdf, is_train):
    """Fit the reference final model on raw features; return alpha, CV score and all predictions."""
    route_stats = (
        wide_pdf[is_train].groupby(["origin", "dest"]).arr_delay.agg(["size", "mean"])
    )
    top_route_means = route_stats.sort_values("size", ascending=False, kind="stable")[
        "mean"
    ][:100]
    x = wide_pdf[
        ["crs_dep_time_hours", "crs_arr_time_hours", "crs_elapsed_time", "distance"]
    ]
    x = x.join(wide_pdf[list(EVENT_WEATHER_COLUMNS)]).astype(float)
    route_means = wide_pdf.join(top_route_means, on=["origin", "dest"])["mean"]
    x["route"] = route_means.fillna(wide_pdf.arr_delay[is_train].mean())
    x = brute_force.standardize(x, is_train).to_numpy()
    x, y = (
        np.hstack([x, *(x[:, :2] ** k for k in range(2, 7))]),
        wide_pdf.arr_delay.to_numpy(),
    )

    alphas = [10.0**exponent for exponent in range(-6, 7)]
    cv_scores = brute_force.cross_validate_ridge(
        wide_pdf.index[is_train], x[is_train], y[is_train], alphas
    ).mean(0)
    best_idx = np.argmax(cv_scores >= cv_scores.max() - 1e-9)
    weights, intercept = brute_force.fit_ridge_path(x[is_train], y[is_train], alphas)[
        best_idx
    ]
    return alphas[best_idx], cv_scores[best_idx], x @ weights + intercept


def test_saved_model_is_validated_on_test_split(spark, tiny_dir, tmp_path):
    actual_pdf = to_pandas_sorted_by_id(
        lifecycle.validate_saved_model(spark, tiny_dir, str(tmp_path))
    )
    wide_pdf = brute_force.build_wide_features(tiny_dir)
    test_pdf = pd.concat(map(pd.read_csv, (tmp_path / "test").glob("*.csv")))
    is_test = wide_pdf.index.isin(test_pdf.id)
    alpha, _, predicted = final_model(wide_pdf, ~is_test)
    assert list(actual_pdf.id) == list(wide_pdf.index[is_test])
    np.testing.assert_allclose(
        actual_pdf.predicted_delay, predicted[is_test], atol=1e-7
    )
    scores = brute_force.scores(
        wide_pdf.arr_delay[is_test].to_numpy(), predicted[is_test]
    )
    [metrics] = actual_pdf.iloc[:, 3:].drop_duplicates().to_dict("records")
    assert metrics == pytest.approx(
        {"n_train": (~is_test).sum(), "alpha": alpha, **scores}
    )


def test_backtest_trains_only_on_flights_before_cutoff(spark, tiny_dir):
    wide_pdf = brute_force.build_wide_features(tiny_dir)
    actual = rows(lifecycle.week_ahead_backtest(spark, tiny_dir))
    assert [row[0] for row in actual] == list(
        pd.date_range("2018-04", "2019-10", freq="QS").date
    )
    for cutoff, *metrics in actual:
        is_train = wide_pdf.fl_date < cutoff
        is_test = wide_pdf.fl_date.between(cutoff, cutoff + timedelta(6))
        alpha, cv_r2, predicted = final_model(wide_pdf, is_train)
        scores = brute_force.scores(
            wide_pdf.arr_delay[is_test].to_numpy(), predicted[is_test]
        )
        assert metrics == pytest.approx(
            [is_train.sum(), is_test.sum(), alpha, cv_r2, *scores.values()]
        )


def test_retraining_overwrites_model_and_submission(spark, tiny_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    submission_dir = str(tmp_path / "out.csv")
    runs_df = lifecycle.retrain_and_resubmit(spark, tiny_dir, model_dir, submission_dir)
    wide_pdf = brute_force.build_wide_features(tiny_dir)
    train_masks = [
        ~wide_pdf.is_holdout & (pd.to_datetime(wide_pdf.fl_date) < "2019"),
        ~wide_pdf.is_holdout,
    ]
    expected = [
        (run, mask.sum(), final_model(wide_pdf, mask)[0])
        for run, mask in enumerate(train_masks, 1)
    ]
    assert rows(runs_df.select("run_no", "n_train", "alpha").distinct()) == expected

    submission_df = linear_models.final_model_submission(spark, tiny_dir).toDF(
        *runs_df.columns[3:]
    )
    second_run_df = runs_df.where("run_no = 2").select(submission_df.columns)
    assert_same_table(second_run_df.toArrow(), submission_df.toArrow())
    written_df = read_csv_text(spark, submission_dir)
    assert (
        written_df.columns[-1] == "expected_delay"
        and 2 * written_df.count() == runs_df.count()
    )


@pytest.mark.parametrize("n_flights", [0, 30])
def test_no_model_is_produced_when_data_is_insufficient_for_tuning(
    spark, tmp_path, n_flights
):
    flights = [samples.make_flight(id) for id in range(n_flights)]
    data_dir = samples.write_tables(
        tmp_path, flights=flights, flight_schedule=[samples.planned()]
    )
    assert lifecycle.retrain_and_resubmit(
        spark, data_dir, str(tmp_path / "model")
    ).isEmpty()
    assert lifecycle.week_ahead_backtest(spark, data_dir).isEmpty()
    validation_rows = rows(
        lifecycle.validate_saved_model(spark, data_dir, str(tmp_path))
    )
    assert all(
        row[2:] == (None, n_flights - len(validation_rows), *4 * [None])
        for row in validation_rows
    )
    assert not (tmp_path / "model").exists()


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_csv(spark.range(1).select(F.raise_error("stopped").cast("int")), path)
    assert read_csv_text(spark, path).count() == 3
    write_csv(spark.range(5), path)
    assert read_csv_text(spark, path).count() == 5
    [backup_dir] = (tmp_path / "_replaced").iterdir()
    assert read_csv_text(spark, str(backup_dir)).count() == 3
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_replaced", "out"]


def test_rerun_in_same_directory_reflects_new_input(
    spark, tiny_dir, awkward_dir, tmp_path
):
    def check_rerun(index, job):
        job(spark, tiny_dir, str(tmp_path / str(index)))
        rerun_df = job(spark, awkward_dir, str(tmp_path / str(index)))
        assert_same_table(rerun_df.toArrow(), job(spark, awkward_dir).toArrow())

    jobs = [
        linear_models.late_only_weather_model,
        partial(evaluation.model_leaderboard, recipes=["distance"]),
        delay_shape.fit_label_normalizer,
        ingestion.split_train_test,
        weather.select_weather_stations,
        weather.extract_daily_weather,
    ]
    run_concurrently(
        spark, [partial(check_rerun, *indexed_job) for indexed_job in enumerate(jobs)]
    )


def test_unchanged_input_skips_retraining(spark, tiny_dir, tmp_path, monkeypatch):
    expected = rows(
        linear_models.distance_baseline_model(spark, tiny_dir, str(tmp_path))
    )
    monkeypatch.setattr(
        Recipe, "train", lambda *_: pytest.fail("The saved model must be used.")
    )
    assert (
        rows(linear_models.distance_baseline_model(spark, tiny_dir, str(tmp_path)))
        == expected
    )


def test_backtest_joins_weather_once_for_all_cutoffs(spark, tmp_path, monkeypatch):
    dates = [date(2019, month, 1) for month in (2, 4, 7)]
    flights = [
        samples.make_flight(n, fl_date=dates[n % 3], distance=n, arr_delay=2 * n)
        for n in range(150)
    ]
    calls = []
    original_transform = EventWeather._transform
    monkeypatch.setattr(
        EventWeather,
        "_transform",
        lambda *args: calls.append(args) or original_transform(*args),
    )
    result_df = lifecycle.week_ahead_backtest(
        spark, samples.write_tables(tmp_path, flights=flights)
    )
    assert rows(result_df, "cutoff", "n_train", "n_test") == [
        (dates[1], 50, 50),
        (dates[2], 100, 50),
    ]
    assert [row.r2 for row in result_df.collect()] == pytest.approx([1, 1])
    assert len(calls) == 1


def test_validation_stages_only_columns_used_by_model(spark, tmp_path, monkeypatch):
    staged_cols, original_stage = [], lifecycle.stage
    monkeypatch.setattr(
        lifecycle,
        "stage",
        lambda df: staged_cols.append(df.columns) or original_stage(df),
    )
    data_dir = samples.write_tables(tmp_path / "data", flights=[samples.make_flight(1)])
    lifecycle.validate_saved_model(spark, data_dir, str(tmp_path / "out"))
    schedule_cols = [
        "fl_date",
        "origin",
        "dest",
        "crs_dep_time",
        "crs_arr_time",
        "crs_elapsed_time",
    ]
    assert staged_cols == [["id", "arr_delay", *schedule_cols, "distance"]]
