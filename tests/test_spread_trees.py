"""Test that trees for large tables match MLlib's splits however training is distributed."""

import random

import pytest
from pyspark.ml import Estimator

from latewing import persistence
from latewing.features.indicators import OneHot
from latewing.models import binning, spread_trees, trees
from latewing.models.recipe import Recipe
from latewing.models.run import score
from latewing.models.trees import Boosting, Forest
from latewing.operators.sampling import fold
from latewing.sources.staging import stage
from latewing.sources.tables import read_flights, stream_table
from tests import samples
from tests.comparing import rows

FEATURES = ("distance", "crs_elapsed_time")


def make_noisy_flights(spark, n_rows=2400):
    """Generate flights with noisy delays and low-cardinality features, so binning is lossless."""
    rng, flights = random.Random(5), []
    for id in range(n_rows):
        distance = rng.randrange(8)
        minutes = rng.randrange(5)
        airport = rng.randrange(3)
        delay = distance**2 + 9 * (minutes % 3) + 31 * (airport == 1) + rng.gauss(0, 9)
        fields = {
            "distance": distance,
            "crs_elapsed_time": minutes,
            "origin": f"A{airport}",
        }
        flights.append(samples.make_flight(id, arr_delay=delay, **fields))
    return samples.table(spark, "flights", flights)


def train(regressor, flights, steps=()):
    recipe = Recipe(
        "test", regressor, steps, FEATURES, standardize=False, keep_holdout=False
    )
    return recipe.train(flights)


def collect_predictions(model, flights):
    return [value for _, value in rows(model.predict(flights), "id", "predicted_delay")]


@pytest.fixture
def small_branches(monkeypatch):
    monkeypatch.setattr(spread_trees, "_ROWS_PER_BRANCH", 700)
    monkeypatch.setattr(spread_trees, "_BYTES_PER_PIECE", 100)
    monkeypatch.setattr(binning, "_FEWEST_ROWS_PER_TASK", 1000)


@pytest.fixture
def mllib_fits(monkeypatch):
    """Record each MLlib regressor fitted during the test."""
    fitted, original_fit = [], Estimator.fit

    def spy_fit(estimator, *args):
        if type(estimator).__module__ == "pyspark.ml.regression":
            fitted.append(estimator)
        return original_fit(estimator, *args)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return fitted


@pytest.mark.usefixtures("small_branches")
def test_shared_scan_boosting_matches_per_tree_mllib_fits(
    spark, tmp_path, monkeypatch, mllib_fits
):
    flights = make_noisy_flights(spark, 6000).filter("id % 25 < 10")
    regressor = Boosting(
        2, max_leaves=(5, None), learning_rate=(0.6,), leaf_penalty=(10,)
    )
    persistence.save(spark, train(regressor, flights), str(tmp_path))
    model = persistence.load(spark, str(tmp_path))
    assert not mllib_fits
    assert all(len(top_tree.tips) > 3 for top_tree in model.regressor.terms[-1].crowns)

    monkeypatch.setattr(trees, "_SMALL_TABLE_ROWS", 10_000)
    mllib_model = train(regressor, flights)
    assert len(mllib_fits) == 10
    for actual, expected in zip(
        model.regressor.trials, mllib_model.regressor.trials, strict=True
    ):
        assert (actual.setting, actual.scores) == (
            expected.setting,
            pytest.approx(expected.scores),
        )
    assert collect_predictions(model, flights) == pytest.approx(
        collect_predictions(mllib_model, flights)
    )


@pytest.mark.usefixtures("small_branches")
def test_forest_grid_search_shares_scans(spark, monkeypatch, mllib_fits):
    flights = make_noisy_flights(spark)
    scans = []
    find_splits = spread_trees._find_splits
    monkeypatch.setattr(
        spread_trees, "_find_splits", lambda *args: scans.append(find_splits(*args))
    )
    full_grid = train(Forest(3, (2, 3), (3, None)), flights).regressor
    assert full_grid.best.setting["max_depth"] == 3 and not mllib_fits
    # One scan per tree level, shared by all folds and settings, plus one per level for the refit.
    assert len(scans) == 6
    single_depth = train(Forest(3, (2,), (3, None)), flights).regressor
    for actual, expected in zip(full_grid.trials[:2], single_depth.trials, strict=True):
        assert (
            actual.scores == pytest.approx(expected.scores, rel=1e-12)
            and len(actual.scores) == 5
        )


@pytest.mark.usefixtures("small_branches")
def test_deep_forest_distinguishes_rare_airports_in_batch_and_streaming(
    spark, tmp_path, mllib_fits
):
    airports = [n % 40 if n < 1000 else n % 2 for n in range(2400)]
    records = [
        samples.make_flight(n, origin=f"A{a}", arr_delay=1 + a)
        for n, a in enumerate(airports)
    ]
    data_dir = samples.write_tables(tmp_path / "data", flights=records)
    flights = read_flights(spark, data_dir)
    model = train(Forest(3), flights, (OneHot(("origin",)),))
    predicted = collect_predictions(model, flights)
    assert not mllib_fits and 1 <= min(predicted) and max(predicted) <= 40
    assert all(
        value == 1 + a for a, value in zip(airports, predicted) if a in (0, 1, 39)
    )
    assert len(set(zip(airports, predicted))) == 40

    writer = model.predict(stream_table(spark, data_dir, "flights")).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "log")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(streamed_df, "id", "predicted_delay") == list(enumerate(predicted))


def test_deep_forest_is_independent_of_subtree_size(spark, monkeypatch, request):
    flights = make_noisy_flights(spark)
    steps = (OneHot(("origin",)),)
    expected = collect_predictions(train(Forest(4), flights, steps), flights)
    request.getfixturevalue("small_branches")
    monkeypatch.setattr(spread_trees, "_TREES_PER_SHUFFLE", 3)
    model = train(Forest(4), flights.repartition(5), steps)
    [forest] = model.regressor.terms
    assert len(forest.branches) == 2 and all(
        2 < len(c.splits) < 10 for c in forest.crowns
    )
    assert (
        collect_predictions(model, flights) == expected
        and len(set(expected)) == 8 * 5 * 3
    )


def test_deep_forest_handles_multiple_blocks_duplicates_and_empty_input(
    spark, monkeypatch, mllib_fits
):
    flights = make_noisy_flights(spark)
    model = train(Forest(2), flights)
    expected = collect_predictions(model, flights)
    monkeypatch.setattr(spread_trees, "ROWS_PER_BLOCK", 500)
    duplicated = collect_predictions(model, flights.union(flights).repartition(6))
    assert duplicated[::2] == duplicated[1::2] == expected and not mllib_fits
    assert collect_predictions(model, flights.filter("id < 0")) == []


def test_bins_are_equal_frequency_and_preserve_rare_values(spark):
    table = stage(
        spark.range(64_000).selectExpr("id AS many", "int(id = 7) AS rare", "3 AS one")
    )
    uniform, rare, constant = binning._compute_bin_edges(table, ("many", "rare", "one"))
    assert (uniform, rare, constant) == (
        tuple(2000 * n - 0.5 for n in range(1, 32)),
        (0.5,),
        (),
    )


def test_boosting_subsamples_numeric_and_one_hot_features(
    spark, monkeypatch, mllib_fits
):
    flights = make_noisy_flights(spark)
    steps = (OneHot(("origin",)),)
    regressor = Boosting(3, learning_rate=(0.5,), feature_share=(0.4,))
    actual = collect_predictions(train(regressor, flights, steps), flights)
    assert not mllib_fits
    monkeypatch.setattr(trees, "_SMALL_TABLE_ROWS", 10_000)
    assert actual == pytest.approx(
        collect_predictions(train(regressor, flights, steps), flights)
    )


@pytest.mark.usefixtures("small_branches")
def test_histogram_subtraction_counts_only_smaller_child(spark, monkeypatch):
    flights = make_noisy_flights(spark)
    row_counter = spark.sparkContext.accumulator(0)
    original_histograms = spread_trees.histograms
    steps = (OneHot(("origin",)),)

    def spy_histograms(codes, sums, node_rows, columns):
        row_counter.add(sum(map(len, node_rows)))
        return original_histograms(codes, sums, node_rows, columns)

    monkeypatch.setattr(spread_trees, "histograms", spy_histograms)
    *_, with_subtraction = train(Boosting(1, (4,)), flights, steps).regressor.terms
    assert row_counter.value <= 2400 + 3 * 1200

    row_counter.value = 0
    monkeypatch.setattr(spread_trees, "_KEPT_HISTOGRAM_BYTES", 0)
    *_, without_subtraction = train(Boosting(1, (4,)), flights, steps).regressor.terms
    assert (
        row_counter.value == 4 * 2400
        and with_subtraction.crowns == without_subtraction.crowns
    )


@pytest.fixture
def stored_trees(monkeypatch):
    """Record the top levels of each tree whose subtrees are written to a table."""
    stored = []
    original_grow_branches = spread_trees._grow_branches

    def spy_grow_branches(table, top_trees, plans):
        stored.extend(top_trees)
        return original_grow_branches(table, top_trees, plans)

    monkeypatch.setattr(spread_trees, "_grow_branches", spy_grow_branches)
    return stored


@pytest.mark.usefixtures("small_branches")
def test_forest_tuning_stores_no_subtrees_and_matches_stored_forest_score(
    spark, stored_trees
):
    flights = make_noisy_flights(spark, 3000)
    best = train(Forest(2, (1, None)), flights).regressor.best
    assert best.setting["max_depth"] is None and len(stored_trees) == 2
    predicted = train(Forest(2), flights.filter(fold() != 3)).predict(
        flights.filter(fold() == 3)
    )
    assert best.scores[3] == pytest.approx(score(predicted).first().r2, rel=1e-9)


def test_boosting_tuning_stores_subtrees_only_for_refit(spark, stored_trees):
    regressor = Boosting(
        2, learning_rate=(0.1, 0.9), feature_share=(0.9,), leaf_penalty=(5,)
    )
    best = train(regressor, make_noisy_flights(spark)).regressor.best
    assert best.setting["learning_rate"] == 0.9 and len(best.scores) == 5
    assert len(stored_trees) == 2
