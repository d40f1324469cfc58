"""Test defining, saving and running recipes from Python, JSON and the CLI."""

import json
from dataclasses import dataclass, replace

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from latewing import cli, persistence
from latewing.features.base import FeatureTransformer
from latewing.features.history import GroupStats
from latewing.features.indicators import OneHot
from latewing.features.schedule import DerivedColumn
from latewing.features.weather import EventWeather, Weather
from latewing.models.catalog import RECIPES
from latewing.models.labels import Normalizer
from latewing.models.linear import LeastSquares, Ridge
from latewing.models.recipe import Recipe
from latewing.models.run import ModelRun
from latewing.plans import evaluation, linear_models
from latewing.sources.tables import read_flights, read_schedule
from tests import samples
from tests.comparing import rows


@dataclass
class LogDistance(FeatureTransformer):
    base: float = 10.0

    def _transform(self, flights):
        return flights.withColumn("log_distance", F.log(self.base, "distance"))


@pytest.mark.parametrize("name", RECIPES)
def test_recipe_json_round_trip(name):
    assert Recipe.from_json(RECIPES[name].to_json()) == RECIPES[name]


def test_json_round_trip_allows_column_named_kind():
    recipe = Recipe("kinds", LeastSquares(), (OneHot(("kind",), {"kind": 3}),))
    assert Recipe.from_json(recipe.to_json()) == recipe


def test_from_json_reports_unknown_kind():
    with pytest.raises(ValueError, match="Unknown kind 'Rigde'"):
        Recipe.from_json('{"name": "typo", "regressor": {"kind": "Rigde"}}')


def test_reloading_model_with_custom_and_mllib_steps_preserves_predictions(
    spark, tiny_dir, tmp_path
):
    bucketizer = Bucketizer(
        splits=[0, 1200, 2401], inputCol="crs_dep_time", outputCol="is_afternoon"
    )
    steps = (
        LogDistance(),
        bucketizer,
        GroupStats(("origin",), ("mean",)),
        OneHot(("mkt_carrier",)),
    )
    recipe = Recipe("mine", Ridge((1.0,)), steps, exclude=("distance", "crs_dep_time"))
    model = recipe.train(read_flights(spark, tiny_dir))
    assert model.features.names == (
        "crs_arr_time",
        "crs_elapsed_time",
        "log_distance",
        "is_afternoon",
        "origin_delay_mean",
    )
    persistence.save(spark, model, str(tmp_path))
    with pytest.raises(FileExistsError):
        persistence.save(spark, model, str(tmp_path))

    schedule = read_schedule(spark, tiny_dir)
    reloaded = persistence.load(spark, str(tmp_path))
    predicted = reloaded.predict(schedule)
    assert rows(predicted) == rows(model.predict(schedule))
    assert rows(predicted.drop("predicted_delay")) == rows(schedule)
    assert set(rows(reloaded.predict(schedule.limit(1)))) < set(rows(predicted))


def test_rejects_outcome_columns_as_features(spark, tiny_dir):
    flights = read_flights(spark, tiny_dir)
    for outcome in ("dep_delay", "arr_delay"):
        with pytest.raises(Exception, match=outcome):
            Recipe("leaky", LeastSquares(), (DerivedColumn("cheat", outcome),)).train(
                flights
            )
        with pytest.raises(ValueError, match=outcome):
            Recipe("leaky", LeastSquares(), features=(outcome,)).train(flights)


def test_training_rejects_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no flights to learn from"):
        linear_models.final_model_validation(spark, empty_dir)


def test_single_row_can_fit_model_but_not_normalizer(spark):
    flights = samples.table(spark, "flights", [samples.make_flight(1, arr_delay=5.0)])
    assert (
        RECIPES["time_of_day"].train(flights).predict(flights).first().predicted_delay
        == 5
    )
    with pytest.raises(ValueError, match="vary too little"):
        RECIPES["time_of_day_normalized"].train(flights)


def test_rejects_output_dir_of_different_recipe(spark, tiny_dir, tmp_path):
    ModelRun(spark, tiny_dir, RECIPES["distance"], str(tmp_path)).validate()
    modified_recipe = replace(RECIPES["distance"], population="distance > 100")
    with pytest.raises(ValueError, match="another recipe"):
        ModelRun(spark, tiny_dir, modified_recipe, str(tmp_path)).validate()


def test_modified_mllib_step_counts_as_different_recipe(spark, tiny_dir, tmp_path):
    def validate(split_time):
        bucketizer = Bucketizer(
            splits=[0, split_time, 2401], inputCol="crs_dep_time", outputCol="band"
        )
        recipe = Recipe("bands", LeastSquares(), (bucketizer,))
        return ModelRun(spark, tiny_dir, recipe, str(tmp_path)).validate()

    assert rows(validate(1200)) == rows(validate(1200))
    with pytest.raises(ValueError, match="another recipe"):
        validate(1300)


def test_model_reuses_normalizer_saved_in_output_dir(spark, tiny_dir, tmp_path):
    saved = Normalizer(n=9, power_lambda=0.5, transformed_mean=1.0, transformed_std=2.0)
    persistence.save(spark, saved, str(tmp_path / "normalizer"))
    assert (
        ModelRun(spark, tiny_dir, RECIPES["airport_size"], str(tmp_path)).model.label
        == saved
    )


def test_json_recipe_matches_equivalent_builtin_job(spark, tiny_dir, tmp_path):
    config = {
        "name": "late_line",
        "population": "arr_delay > 0",
        "features": ["distance"],
        "regressor": {"kind": "LeastSquares"},
    }
    path = tmp_path / "recipe.json"
    path.write_text(json.dumps(config))
    actual = evaluation.run_configured_recipe(
        spark, tiny_dir, str(tmp_path), str(path)
    ).first()
    expected = linear_models.late_only_distance_model(spark, tiny_dir).first()
    assert (actual.n_train, actual.r2) == pytest.approx((expected.n_train, expected.r2))
    assert (tmp_path / "submission" / "_SUCCESS").exists()


def test_example_recipe_beats_mean_baseline(spark, small_dir):
    assert evaluation.run_configured_recipe(spark, small_dir).first().r2_early_zero > 0


def test_leaderboard_resumes_without_retraining(spark, tiny_dir, tmp_path, monkeypatch):
    attempts, original_train = [], Recipe.train

    def train_with_one_failure(recipe, *inputs):
        attempts.append(recipe.name)
        if recipe.name == "weather" and attempts.count("weather") == 1:
            raise InterruptedError
        return original_train(recipe, *inputs)

    monkeypatch.setattr(Recipe, "train", train_with_one_failure)
    with pytest.raises(InterruptedError):
        evaluation.model_leaderboard(spark, tiny_dir, str(tmp_path))
    leaderboard = evaluation.model_leaderboard(spark, tiny_dir, str(tmp_path))
    assert sorted(attempts) == sorted([*evaluation.DEFAULT_CANDIDATES, "weather"])

    ranks, scores = zip(*rows(leaderboard, "score_rank", "r2"), strict=True)
    assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
    expected = (
        linear_models.route_mean_model(spark, tiny_dir)
        .select(leaderboard.columns[2:])
        .first()
    )
    assert leaderboard.filter("recipe = 'route_mean'").first()[2:] == pytest.approx(
        expected[:]
    )


def test_cli_passes_options_and_saves_sorted_results(spark, tiny_dir, tmp_path):
    path = tmp_path / "routes.csv"
    options = ["--n-routes", "3", "--sort", "n_train", "--save", str(path)]
    cli.main(["top_routes_report", tiny_dir, *options])
    lines = [
        line
        for part in sorted(path.glob("part-*"))
        for line in part.read_text().split()[1:]
    ]
    counts = [int(line.split(",")[3]) for line in lines]
    assert len(counts) == 3 and counts == sorted(counts)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.all_jobs())


def test_weather_is_joined_before_learned_features_are_added(spark, monkeypatch):
    input_columns = []
    original_transform = EventWeather._transform

    def spy_transform(step, flights):
        input_columns.append(set(flights.columns))
        return original_transform(step, flights)

    monkeypatch.setattr(EventWeather, "_transform", spy_transform)
    flights = samples.table(
        spark, "flights", [samples.make_flight(n, arr_delay=7) for n in range(9)]
    )
    empty_weather = Weather(samples.table(spark, "weather_events", []))
    predicted = (
        RECIPES["final"].train(flights, empty_weather).predict(flights, empty_weather)
    )
    assert rows(predicted, "predicted_delay") == 9 * [(7,)]
    assert [
        cols & {"origin__dest_mean", "crs_dep_time_hours_6"} for cols in input_columns
    ] == [set(), set()]
