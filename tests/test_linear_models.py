"""Test each linear recipe against a brute-force reference that refits per fold and alpha."""

import json
import tracemalloc
from functools import partial

import numpy as np
import pandas as pd
import pytest

from latewing import persistence
from latewing.concurrency import run_concurrently
from latewing.features.indicators import OneHot
from latewing.features.schedule import Calendar, DerivedColumn
from latewing.features.weather import Weather
from latewing.models import normal_equations
from latewing.models.catalog import RECIPES
from latewing.models.labels import RawDelay
from latewing.models.linear import LeastSquares, Ridge
from latewing.models.recipe import Recipe
from latewing.models.regressor import FOLD, TARGET, TrainingData
from latewing.models.run import SUBMISSION_KEYS
from latewing.operators import moments
from latewing.plans import features_sql, linear_models
from latewing.sources.csv_files import read_csv
from latewing.sources.tables import read_flights, read_schedule
from tests import brute_force, samples
from tests.brute_force import standardize
from tests.comparing import assert_same_table, rows

ALPHAS = [10.0**exponent for exponent in range(-6, 7)]
SCHEDULE_FEATURES = ["crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance"]
CALENDAR_FEATURES = ["month", "day", "hour", "haul"]


class Expected:
    """Reference results for a linear model tuned on the given feature table."""

    def __init__(
        self, x, delays, alphas=ALPHAS, forward=np.asarray, inverse=np.asarray
    ):
        is_train = x.index % 5 != 0
        ids = x.index[is_train]
        matrix = x.to_numpy(float)
        self.delays = delays[x.index].to_numpy()
        target = forward(self.delays)[is_train]
        self.curve = brute_force.cross_validate_ridge(
            ids, matrix[is_train], target, alphas, inverse
        )
        mean_r2 = self.curve.mean(0)
        best = np.argmax(mean_r2 >= mean_r2.max() - 1e-9)
        self.weights, self.intercept = brute_force.fit_ridge_path(
            matrix[is_train], target, alphas
        )[best]
        self.predicted = predicted = inverse(matrix @ self.weights + self.intercept)
        self.training_scores = brute_force.scores(
            self.delays[is_train], predicted[is_train]
        )
        self.figures = {
            "n_train": is_train.sum(),
            "n_holdout": (~is_train).sum(),
            "n_features": x.shape[1],
            "alpha": alphas[best],
            "cv_r2": mean_r2[best],
            "intercept": self.intercept,
            **brute_force.scores(self.delays[~is_train], predicted[~is_train]),
        }

    def check(self, df, **overrides):
        [actual] = df.collect()
        expected = {name: {**self.figures, **overrides}[name] for name in df.columns}
        assert actual.asDict() == pytest.approx(expected, rel=1e-6, abs=1e-9)


@pytest.fixture(scope="module")
def wide(messy_dir):
    return brute_force.build_wide_features(messy_dir)


def read_final_features(data_dir):
    return brute_force.query(data_dir, features_sql.FINAL_FEATURE_TABLE).iloc[:, 2:]


def get_weather_columns(df):
    return [name for name in df if name.endswith(("_o", "_d"))]


def build_polynomial_features(x):
    return pd.concat([standardize(x) ** k for k in range(1, 7)], axis=1)


def test_final_model_matches_reference_end_to_end(spark, messy_dir, wide, tmp_path):
    x = read_final_features(messy_dir)
    output_dir = str(tmp_path / "out")
    expected = Expected(x, wide.arr_delay)
    expected.check(linear_models.final_model_validation(spark, messy_dir, output_dir))

    curve = linear_models.ridge_grid_search(spark, messy_dir, output_dir).toPandas()
    assert list(curve.exponent) == list(range(-6, 7))
    assert list(curve.alpha[curve.is_best]) == [expected.figures["alpha"]]
    summary = [expected.curve.mean(0), expected.curve.min(0), expected.curve.max(0)]
    np.testing.assert_allclose(
        curve[["mean_r2", "min_r2", "max_r2"]].T, summary, atol=1e-11
    )

    coefficients_df = linear_models.final_model_coefficients(
        spark, messy_dir, output_dir
    )
    weights = pd.Series(expected.weights, x.columns)
    assert dict(rows(coefficients_df, "feature", "coefficient")) == pytest.approx(
        {**weights, "intercept": expected.intercept}
    )
    ranked = rows(coefficients_df.dropna(), "importance_rank", "feature")
    assert ranked == list(enumerate(weights[:19].abs().nlargest(5).index, 1))

    # Append the scheduled flights as holdout rows so the same SQL computes their features.
    schedule_rows = samples.read_rows(messy_dir, "flight_schedule")
    extra_holdout = [
        samples.make_flight(-5 * number, **row)
        | {"fl_date": pd.Timestamp(row["fl_date"]).date(), "tail_num": "Z1"}
        for number, row in enumerate(schedule_rows, 1)
    ]
    combined_dir = samples.write_tables(
        tmp_path / "both",
        flights=samples.read_rows(messy_dir, "flights") + extra_holdout,
        weather_events=samples.read_rows(messy_dir, "weather_events"),
    )
    predicted = (
        read_final_features(combined_dir) @ expected.weights + expected.intercept
    )
    submission = linear_models.final_model_submission(spark, messy_dir, output_dir)
    expected_rows = sorted(
        (row["fl_date"], row["origin"], predicted[row["id"]]) for row in extra_holdout
    )
    actual_rows = rows(submission, "fl_date", "origin", "predicted_delay")
    assert [row[:2] for row in actual_rows] == [row[:2] for row in expected_rows]
    assert [row[2] for row in actual_rows] == pytest.approx(
        [row[2] for row in expected_rows]
    )


def test_weather_models(spark, messy_dir, wide, tmp_path):
    x = wide[SCHEDULE_FEATURES + get_weather_columns(wide)]
    expected = Expected(standardize(x), wide.arr_delay)
    expected.check(linear_models.weather_ridge_model(spark, messy_dir, str(tmp_path)))
    saved_weights = json.loads((tmp_path / "weights.json").read_text())
    assert saved_weights == pytest.approx(
        dict(zip(x.columns, expected.weights, strict=True))
    )
    expected_late = Expected(standardize(x[wide.arr_delay > 0]), wide.arr_delay)
    expected_late.check(linear_models.late_only_weather_model(spark, messy_dir))


def test_time_of_day_models(spark, messy_dir, wide):
    expected = Expected(
        build_polynomial_features(wide.filter(like="_hours")), wide.arr_delay
    )
    expected.check(linear_models.time_of_day_model(spark, messy_dir))
    by_hour = wide.assign(guess=expected.predicted)[wide.is_holdout].groupby("hour")
    curve = by_hour.agg({"arr_delay": ["size", "mean"], "guess": "mean"}).reset_index()
    np.testing.assert_allclose(
        rows(linear_models.time_of_day_curve(spark, messy_dir)), curve
    )

    normalizer = brute_force.PowerTransform(brute_force.read_arrival_delays(messy_dir))
    x = build_polynomial_features(wide[SCHEDULE_FEATURES[:2]])
    expected_normalized = Expected(
        x, wide.arr_delay, ALPHAS, normalizer.forward, normalizer.inverse
    )
    expected_normalized.check(
        linear_models.time_of_day_normalized_model(spark, messy_dir)
    )


def test_airport_size_model(spark, messy_dir, wide):
    train_df = wide[~wide.is_holdout]
    x = wide[["origin", "dest"]].apply(
        lambda col: col.map(train_df[col.name].value_counts())
    )
    normalizer = brute_force.PowerTransform(brute_force.read_arrival_delays(messy_dir))
    expected = Expected(
        x.fillna(0), wide.arr_delay, [0], normalizer.forward, normalizer.inverse
    )
    outbound, inbound = expected.weights
    result = linear_models.airport_size_model(spark, messy_dir)
    expected.check(result, outbound_weight=outbound, inbound_weight=inbound)


def test_route_mean_model(spark, messy_dir, wide):
    x = standardize(wide[["top_route_mean", "has_top_route_mean"]])
    expected = Expected(
        x[wide.is_holdout | (wide.has_top_route_mean == 1)], wide.arr_delay
    )
    row_counts = {
        "n_train": (~wide.is_holdout).sum(),
        "n_fitted": expected.figures["n_train"],
    }
    expected.check(linear_models.route_mean_model(spark, messy_dir), **row_counts)


def test_group_statistic_models(spark, messy_dir, wide):
    expected = Expected(
        standardize(wide.filter(regex="_id_delay_(mean|std)")), wide.arr_delay
    )
    expected.check(linear_models.airport_stats_ridge_model(spark, messy_dir))
    x = standardize(
        wide[SCHEDULE_FEATURES + CALENDAR_FEATURES].join(wide.filter(like="_delay_"))
    )
    assert x.shape[1] == 78
    Expected(x, wide.arr_delay).check(
        linear_models.group_stats_ridge_model(spark, messy_dir)
    )

    unpenalized = Expected(x, wide.arr_delay, [0])
    scores = linear_models.group_stats_least_squares(spark, messy_dir)
    train, holdout = (
        scores.where(scores.side == split).drop("side")
        for split in ("train", "holdout")
    )
    unpenalized.check(
        train, n=unpenalized.figures["n_train"], **unpenalized.training_scores
    )
    unpenalized.check(holdout, n=unpenalized.figures["n_holdout"])


@pytest.mark.parametrize(
    "job, least_delay, alphas",
    [
        (linear_models.one_hot_ridge_model, -np.inf, ALPHAS),
        (linear_models.late_only_one_hot_ridge_model, 1, ALPHAS[2:-2]),
    ],
)
def test_one_hot_models(spark, messy_dir, wide, tmp_path, job, least_delay, alphas):
    flights = samples.read_rows(messy_dir, "flights")
    population = [row for row in flights if (row["arr_delay"] or 0) >= least_delay]
    data_dir = samples.write_tables(tmp_path, flights=population)
    slots = brute_force.query(data_dir, features_sql.ONE_HOT_FEATURES)
    active_slots = slots.filter(like="_slot").to_numpy()
    dense = {
        slot: (active_slots == slot).any(axis=1) for slot in range(slots.width.iloc[0])
    }
    x = pd.DataFrame(dense, slots.index).join(
        wide[SCHEDULE_FEATURES + CALENDAR_FEATURES + get_weather_columns(wide)]
    )
    expected = Expected(standardize(x), wide.arr_delay, alphas, lambda y: y.clip(min=0))
    expected.check(job(spark, messy_dir))


def train_regressor(spark, regressor, points, features=("distance",)):
    flights = [
        samples.make_flight(id, distance=x, crs_elapsed_time=2 * x, arr_delay=y)
        for id, x, y in points
    ]
    recipe = Recipe("test", regressor, features=features, standardize=False)
    return recipe.train(samples.table(spark, "flights", flights)).regressor


def test_ridge_matches_hand_computed_solution(spark):
    points = [(1, 1, 2), (2, 2, 4), (3, 3, 6)]
    model = train_regressor(spark, Ridge((2.0,)), points, ("distance", "crs_dep_time"))
    assert (model.weights["distance"], model.intercept) == pytest.approx((1, 2))
    assert model.weights["crs_dep_time"] == 0


def test_collinear_features_yield_minimum_norm_solution(spark):
    points = [(1, 1, 5), (2, 2, 10), (3, 4, 20)]
    model = train_regressor(
        spark, LeastSquares(), points, ("distance", "crs_elapsed_time")
    )
    assert model.weights == pytest.approx({"distance": 1, "crs_elapsed_time": 2})


@pytest.mark.parametrize("in_minutes", [False, True])
def test_skips_folds_with_fewer_than_two_distinct_labels(spark, in_minutes):
    ridge = Ridge((10.0, 1.0), tune_in_minutes=in_minutes)
    one_fold = [(1, 1, 2), (2, 2, 5)]
    unscored_trial = train_regressor(spark, ridge, one_fold).best
    assert (unscored_trial.setting, unscored_trial.mean_score) == ({"alpha": 1}, None)
    three_folds = [*one_fold, (6, 3, 7), (7, 4, 7), (11, 5, 9)]
    assert len(train_regressor(spark, ridge, three_folds).best.scores) == 1


@pytest.mark.parametrize("regressor", [LeastSquares(), Ridge((1e-9,))])
def test_predictions_are_invariant_to_feature_scale(spark, tiny_dir, regressor):
    flights = read_flights(spark, tiny_dir)

    def predict_with_scale(factor):
        steps = (Calendar(), DerivedColumn("stretched", f"distance * {factor}"))
        recipe = Recipe(
            "units", regressor, steps, ("stretched", "hour", "haul"), standardize=False
        )
        return rows(recipe.train(flights).predict(flights), "id", "predicted_delay")

    np.testing.assert_allclose(
        predict_with_scale(1), predict_with_scale(1_000_000), atol=1e-6
    )


def assert_same_fit(actual, expected):
    for actual_trial, expected_trial in zip(
        actual.trials, expected.trials, strict=True
    ):
        assert actual_trial.scores == pytest.approx(expected_trial.scores, abs=1e-6)
    assert actual.training_r2 == pytest.approx(expected.training_r2, abs=1e-9)
    assert actual.slot_weights == pytest.approx(expected.slot_weights, abs=1e-6)


def test_fit_above_max_width_matches_dense_fit(spark, small_dir, monkeypatch):
    inputs = read_flights(spark, small_dir), Weather.read(spark, small_dir)
    expected = RECIPES["one_hot_ridge"].train(*inputs).regressor
    monkeypatch.setattr(moments, "MAX_WIDTH", 5)
    assert_same_fit(RECIPES["one_hot_ridge"].train(*inputs).regressor, expected)


def test_fit_above_collect_limit_matches_dense_fit_or_raises(
    spark, tiny_dir, monkeypatch
):
    recipe = Recipe(
        "wide", Ridge((10.0,)), (Calendar(), OneHot(("haul",))), ("distance", "hour")
    )
    expected = recipe.train(read_flights(spark, tiny_dir)).regressor
    for limit in ("MAX_LOCAL_BYTES", "MAX_WIDTH"):
        monkeypatch.setattr(moments, limit, 0)
        assert_same_fit(recipe.train(read_flights(spark, tiny_dir)).regressor, expected)
    monkeypatch.setattr(normal_equations, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        recipe.train(read_flights(spark, tiny_dir))


def test_model_jobs_write_predictions_for_all_scheduled_flights(
    spark, awkward_dir, tmp_path
):
    schedule = read_schedule(spark, awkward_dir)
    weather = Weather.read(spark, awkward_dir)

    def check_submission(name):
        getattr(linear_models, f"{name}_model")(
            spark, awkward_dir, str(tmp_path / name)
        )
        model = persistence.load(spark, str(tmp_path / name / "model"))
        expected = model.predict(schedule, weather).select(
            *SUBMISSION_KEYS, "predicted_delay"
        )
        actual = read_csv(spark, str(tmp_path / name / "submission"), expected.schema)
        assert_same_table(actual.toArrow(), expected.toArrow())

    names = [
        "distance_baseline",
        "airport_size",
        "time_of_day",
        "time_of_day_normalized",
    ]
    names += [
        "one_hot_ridge",
        "late_only_distance",
        "late_only_weather",
        "late_only_one_hot_ridge",
    ]
    run_concurrently(spark, [partial(check_submission, name) for name in names])


def test_wide_fit_collects_one_matrix_per_solve(spark, monkeypatch):
    flights = [
        samples.make_flight(
            n, origin=f"A{n % 41}", distance=n % 13, arr_delay=n % 41 + n % 7
        )
        for n in range(2000)
    ]
    flights_df = samples.table(spark, "flights", flights)
    recipe = Recipe(
        "wide", Ridge((1.0, 10.0, 100.0)), (OneHot(("origin",)),), ("distance",)
    )
    expected = recipe.train(flights_df).regressor

    collected_row_counts = []
    original_arrays = moments._arrays

    def spy_arrays(df):
        columns = original_arrays(df)
        collected_row_counts.append(len(columns[0]))
        # One collect for the marginals, then a matrix and scores for each of five folds and the refit.
        assert len(collected_row_counts) <= 13
        return columns

    monkeypatch.setattr(moments, "_arrays", spy_arrays)
    monkeypatch.setattr(moments, "MAX_WIDTH", 5)
    monkeypatch.setattr(moments, "MAX_LOCAL_BYTES", 4000)
    assert_same_fit(recipe.train(flights_df).regressor, expected)
    assert max(collected_row_counts) < 500


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_high_cardinality_ridge_does_not_allocate_dense_matrix(spark):
    width = 2000
    columns = (
        f"0 AS {FOLD}",
        f"int(id % {width}) AS slot",
        f"id % 2 * 2 - 1 AS {TARGET}",
    )
    df = spark.range(2 * width).selectExpr(*columns)
    train_data = TrainingData(df, 2 * width, (), ("slot",), width, RawDelay())
    [weights], peak_bytes = measure_peak_memory(
        normal_equations.NormalEquations(train_data).solve, [500.0]
    )
    shrunk_weight = 2 / (2 + 500 * (width - 1) / width**2)
    assert weights == pytest.approx(
        [0, *width // 2 * [-shrunk_weight, shrunk_weight]], abs=1e-9
    )
    assert peak_bytes < 8 * width**2 / 4


def test_building_local_matvec_uses_less_memory_than_its_input(monkeypatch):
    monkeypatch.setattr(moments, "_CELLS_PER_SLICE", 5000)
    rng = np.random.default_rng(3)
    upper = np.triu(rng.random((1000, 1000)))
    upper[300:] *= upper[300:] < 0.001
    upper[:, 900:] *= upper[:, 900:] < 0.1
    i, j = np.array(upper.nonzero(), np.int32)
    matvec, peak_bytes = measure_peak_memory(
        moments._make_local_matvec, i, j, upper[i, j], 1000
    )
    vector = rng.random(1000)
    assert matvec(vector) == pytest.approx((upper + np.triu(upper, 1).T) @ vector)
    assert peak_bytes < 16 * len(i)
