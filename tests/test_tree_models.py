"""Test tree ensemble pruning, hyperparameter tuning and accuracy on held-out flights."""

import json
import weakref
from dataclasses import replace
from itertools import product

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from latewing import persistence
from latewing.features.indicators import OneHot
from latewing.models import tuning
from latewing.models.catalog import RECIPES
from latewing.models.pruning import prune_to_sql
from latewing.models.recipe import Recipe
from latewing.models.regressor import Trial
from latewing.models.trees import Boosting, Forest, TreeRegressor
from latewing.sources.tables import read_flights
from tests import samples
from tests.comparing import evaluate_expression, rows


class Node:
    def __init__(self, value, size, gain=0, split=None):
        self.value = value
        self.size = size
        self.gain = gain
        self.split = split
        self.is_leaf = split is None


LEFT_SUBTREE = Node(-2, 4, gain=4, split=(0, 1, Node(-3, 2), Node(-1, 2)))
RIGHT_SUBTREE = Node(12, 4, gain=16, split=(0, 3, Node(10, 2), Node(14, 2)))
TREE = Node(5, 8, gain=100, split=(0, 2, LEFT_SUBTREE, RIGHT_SUBTREE))


def fit_predict(spark, regressor, flight_overrides, **recipe_kwargs):
    """Train a model on a few sample flights and return its prediction for each one."""
    flights = [
        samples.make_flight(id, **fields) for id, fields in enumerate(flight_overrides)
    ]
    flights_df = samples.table(spark, "flights", flights)
    model = Recipe("test", regressor, keep_holdout=False, **recipe_kwargs).train(
        flights_df
    )
    return [
        value for _, value in rows(model.predict(flights_df), "id", "predicted_delay")
    ]


@pytest.mark.parametrize(
    "limits, expected",
    [
        ({}, [-3, -1, 10, 14]),
        ({"max_depth": 1, "max_leaves": 3}, [-2, -2, 12, 12]),
        ({"max_leaves": 3}, [-2, -2, 10, 14]),
        ({"max_leaves": 1}, [5, 5, 5, 5]),
        ({"penalty": 4}, [-1, 0, 8, 12]),
    ],
)
def test_pruning_keeps_highest_gain_splits(spark, limits, expected):
    assert (
        evaluate_expression(
            spark, F.expr(prune_to_sql(TREE, ["x"], **limits)), "int", [1, 2, 3, 4]
        )
        == expected
    )


def test_grid_and_coordinate_search_find_best_params():
    def evaluate(candidates):
        return [
            Trial(p, (-abs(p["a"] - 4) - abs(p["b"]) - abs(p["c"] - 1),))
            for p in candidates
        ]

    grid = {"a": range(5), "b": range(5), "c": range(2)}
    for search, n_trials in ((tuning.search, 50), (tuning.search_in_turn, 10)):
        trials = search(grid, evaluate)
        assert len(trials) == n_trials
        assert tuning.select_best_trial(trials).setting == {"a": 4, "b": 0, "c": 1}


def test_grid_search_finds_combination_missed_by_coordinate_search():
    def evaluate(candidates):
        return [
            Trial(p, (p["max_depth"] == 5 and p["learning_rate"] == 0.1,))
            for p in candidates
        ]

    grid = RECIPES["subsampled_boosting"].regressor.grid()
    grid_trials, coordinate_trials = (
        search(grid, evaluate) for search in (tuning.search, tuning.search_in_turn)
    )
    assert (len(grid_trials), tuning.select_best_trial(grid_trials).mean_score) == (
        300,
        1,
    )
    assert (
        len(coordinate_trials),
        tuning.select_best_trial(coordinate_trials).mean_score,
    ) == (14, 0)


def test_pruned_forest_scores_match_forest_trained_at_same_depth(spark, tiny_dir):
    def get_first_trial_scores(**grid):
        model = Recipe("forest", Forest(n_trees=3, **grid)).train(
            read_flights(spark, tiny_dir)
        )
        return model.regressor.trials[0].scores

    unpruned_scores = get_first_trial_scores(max_depth=(2,), max_leaves=(None, 3))
    assert len(unpruned_scores) == 5
    assert get_first_trial_scores(max_depth=(2, 5)) == pytest.approx(unpruned_scores)


@pytest.mark.parametrize("depth", [1, None])
def test_boosting_starts_from_mean_and_applies_shrinkage(spark, depth):
    flights = [{"distance": 1, "arr_delay": 0}, {"distance": 2, "arr_delay": 100}]
    unpenalized_predictions = fit_predict(spark, Boosting(max_depth=(depth,)), flights)
    assert unpenalized_predictions == pytest.approx([17.43, 82.57], abs=0.005)
    # The penalty reduces successive residuals 50 and 30 to 40 and 20; the learning rate halves each.
    penalized_regressor = Boosting(
        2, (depth,), learning_rate=(0.5,), leaf_penalty=(10,)
    )
    assert fit_predict(spark, penalized_regressor, flights) == pytest.approx([20, 80])


FEATURE_GRID_ROWS = [
    {"distance": x1, "crs_elapsed_time": x2, "arr_delay": 100 * x1 + 80 * x2}
    for x1, x2 in product((0, 1), repeat=2)
]


def test_boosting_fits_residuals_of_previous_pruned_trees(spark):
    stumps = Boosting(n_trees=2, max_leaves=(2,), learning_rate=(0.3,))
    assert fit_predict(spark, stumps, FEATURE_GRID_ROWS) == pytest.approx(
        [63, 87, 93, 117]
    )


def test_boosting_subsamples_features_once_per_tree(spark):
    tree = Boosting(n_trees=1, learning_rate=(1.0,), feature_share=(0.5,))
    actual = fit_predict(
        spark, tree, FEATURE_GRID_ROWS, features=("distance", "crs_elapsed_time")
    )
    assert actual in ([40, 40, 140, 140], [50, 130, 50, 130])


@pytest.mark.parametrize("max_leaves", [None, 14])
def test_forest_fits_data_requiring_depth_13(spark, max_leaves):
    flights = [{"origin": f"A{n % 14}", "arr_delay": 10 * (n % 14)} for n in range(280)]
    forest = Forest(n_trees=3, max_leaves=(max_leaves,))
    actual = fit_predict(spark, forest, flights, steps=(OneHot(("origin",)),))
    assert actual == pytest.approx([flight["arr_delay"] for flight in flights])


def test_forest_fits_rare_airport_category(spark):
    flights = 10 * [{"origin": "RRR", "arr_delay": 300}] + 1990 * [{}]
    actual = fit_predict(
        spark, Forest(n_trees=2), flights, steps=(OneHot(("origin",)),)
    )
    assert actual == 10 * [300] + 1990 * [0]


@pytest.mark.parametrize(
    "regressor, kind, most_trees",
    [
        (Forest(20), RandomForestRegressionModel, 6),
        (Boosting(6), DecisionTreeRegressionModel, 3),
    ],
)
def test_number_of_deep_trees_in_memory_is_bounded(
    spark, tmp_path, monkeypatch, regressor, kind, most_trees
):
    live_models = weakref.WeakKeyDictionary()
    live_tree_counts = []
    original_transform = kind.transform

    def transform_spy(model, df):
        live_models[model] = getattr(model, "getNumTrees", 1)
        live_tree_counts.append(sum(live_models.values()))
        return original_transform(model, df)

    monkeypatch.setattr(kind, "transform", transform_spy)
    flights = [
        samples.make_flight(n, distance=n % 2, arr_delay=100 * (n % 2))
        for n in range(60)
    ]
    flights_df = samples.table(spark, "flights", flights)
    trained_model = Recipe("test", regressor, keep_holdout=False).train(flights_df)
    persistence.replace(spark, trained_model, str(tmp_path / "model"))
    predictions = persistence.load(spark, str(tmp_path / "model")).predict(flights_df)

    residual = 50 * 0.9**6 if isinstance(regressor, Boosting) else 0
    actual = [value for _, value in rows(predictions, "id", "predicted_delay")]
    assert actual == pytest.approx(30 * [residual, 100 - residual])
    assert max(live_tree_counts) <= most_trees and not live_models


def test_forest_is_independent_of_parallelism(spark, tiny_dir, setting, monkeypatch):
    def predict_with_cores(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        setting("spark.sql.shuffle.partitions", str(n_cores))
        flights_df = read_flights(spark, tiny_dir).repartition(n_cores)
        model = Recipe("forest", Forest(n_trees=3, max_depth=(3,))).train(flights_df)
        return rows(model.predict(flights_df), "id", "predicted_delay")

    monkeypatch.setattr("latewing.models.trees._ROWS_PER_TASK", 500)
    assert predict_with_cores(2) == predict_with_cores(7)


def test_forest_is_independent_of_row_order_and_holdout_labels(spark, tiny_dir):
    flights_df = read_flights(spark, tiny_dir)
    altered_label = F.expr("if(id % 5 = 0, 999, arr_delay)")
    altered_df = flights_df.repartition(5).withColumn("arr_delay", altered_label)
    recipe = Recipe(
        "forest", Forest(n_trees=5, max_depth=(4,), features_per_split=(2,))
    )
    expected, actual = (
        recipe.train(df).predict(flights_df) for df in (flights_df, altered_df)
    )
    assert rows(expected, "id", "predicted_delay") == rows(
        actual, "id", "predicted_delay"
    )


@pytest.fixture(
    params=["fewer_trees", pytest.param("all_trees", marks=pytest.mark.slow)]
)
def recipe_size(request, monkeypatch):
    """Run jobs with a fifth of the trees (a few minutes) or at full size (about 15 minutes)."""
    for name, recipe in RECIPES.items():
        if request.param == "fewer_trees" and isinstance(
            recipe.regressor, TreeRegressor
        ):
            small_regressor = replace(
                recipe.regressor, n_trees=recipe.regressor.n_trees // 5
            )
            monkeypatch.setitem(
                RECIPES, name, replace(recipe, regressor=small_regressor)
            )


def test_large_fits_run_sequentially_and_match_parallel_scores(spark, monkeypatch):
    flights = [
        samples.make_flight(n, distance=n, arr_delay=n + n % 7) for n in range(200)
    ]
    flights_df = samples.table(spark, "flights", flights)
    recipe = Recipe("forest", Forest(n_trees=2, max_depth=(1, 2)))
    parallel_trials = recipe.train(flights_df).regressor.trials
    active_fits = []
    active_fit_counts = []
    original_fit = RandomForestRegressor._fit

    def fit_spy(estimator, train_df):
        active_fits.append(estimator)
        active_fit_counts.append(len(active_fits))
        model = original_fit(estimator, train_df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(RandomForestRegressor, "_fit", fit_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr("latewing.models.trees._CACHED_ROWS_PER_CORE", 50)
    assert recipe.train(flights_df).regressor.trials == parallel_trials
    assert active_fit_counts == 6 * [1]
