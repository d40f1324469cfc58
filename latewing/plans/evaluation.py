"""Jobs that compute baselines and compare delay models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from latewing.concurrency import run_concurrently
from latewing.features.weather import Weather
from latewing.models.catalog import RECIPES
from latewing.models.recipe import Recipe
from latewing.models.run import TRAINING_TABLES, ModelRun
from latewing.operators import frequencies as freq
from latewing.operators.cleaning import complete_flights, is_late
from latewing.operators.ranking import with_rank
from latewing.operators.reshape import explode_rows
from latewing.operators.sampling import is_holdout
from latewing.operators.scoring import SCORES, delay_metrics
from latewing.sources import storage
from latewing.sources.restartable import KeyedTable
from latewing.sources.schemas import LABEL, build_schema
from latewing.sources.staging import stage
from latewing.sources.tables import (
    create_literal_df,
    read_flights,
    compute_tables_version,
    append_literal_rows,
)

DEFAULT_CANDIDATES = ("final", "weather", "route_mean", "time_of_day", "distance")

_LEADERBOARD_SCHEMA = build_schema(
    recipe=StringType(),
    inputs=StringType(),
    n_holdout=LongType(),
    **dict.fromkeys(SCORES, DoubleType()),
)


def score_predictions(
    spark: SparkSession, data_dir: str, column: str = "dep_delay"
) -> DataFrame:
    """Evaluate a column as a prediction of arrival delay, per operating carrier and overall."""
    flights = read_flights(spark, data_dir)
    predictions = flights.select(
        F.col("op_unique_carrier").alias("carrier"), LABEL, column
    ).dropna()
    is_overall = F.grouping("carrier") == 1
    return (
        append_literal_rows(predictions, [(None, None, None)])
        .rollup("carrier")
        .agg(
            F.when(is_overall, "all").otherwise("carrier").alias("scope"),
            F.count(LABEL).alias("n"),
            F.count_if(is_late()).alias("n_late"),
            *delay_metrics(LABEL, column),
        )
        .filter("scope = 'all' OR n > 0")
        .select(
            "scope",
            F.coalesce("carrier", F.lit("")).alias("carrier"),
            "n",
            "n_late",
            *SCORES,
        )
    )


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median absolute error of a training-median baseline for all and late flights."""
    flights = complete_flights(read_flights(spark, data_dir)).withColumn(
        "is_holdout", is_holdout()
    )
    counts = stage(freq.count_values(flights, LABEL, ["is_holdout"])).rows
    delay = F.col("value")
    population_counts = append_literal_rows(
        counts, [(False, None, 0), (True, None, 0)]
    ).select(
        explode_rows(
            ["population", "value"],
            [("all", delay), ("late", F.when(delay > 0, delay))],
        ),
        "is_holdout",
        "frequency",
    )
    train_medians = (
        population_counts.filter("NOT is_holdout")
        .groupBy("population")
        .agg(freq.count().alias("n_train"), freq.median().alias("train_median"))
    )
    return (
        population_counts.filter("is_holdout")
        .join(train_medians, "population")
        .withColumn("value", F.abs(delay - F.col("train_median")))
        .groupBy("population", "n_train", "train_median")
        .agg(freq.count().alias("n_holdout"), freq.median().alias("median_abs_error"))
        .select(
            "population", "n_train", "n_holdout", "train_median", "median_abs_error"
        )
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipes: Sequence[str] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Train and validate the named recipes, then rank all scores stored in the output folder.

    Each model is saved under its recipe name and its scores are upserted as soon as validation
    finishes, so an interrupted run can resume. Scores from other input versions are ignored.
    """
    if unknown_recipes := sorted(set(recipes) - RECIPES.keys()):
        raise ValueError(
            f"Unknown recipes {unknown_recipes}; choose among {sorted(RECIPES)}."
        )
    output_folder = storage.resolve_output_folder(spark, output_dir)
    leaderboard = KeyedTable(
        spark, storage.join(output_folder, "scores"), _LEADERBOARD_SCHEMA, ["recipe"]
    )
    weather = Weather.read(spark, data_dir)
    input_version = compute_tables_version(spark, data_dir, TRAINING_TABLES)
    is_current = F.col("inputs") == input_version

    def evaluate_recipe(name: str) -> None:
        model_dir = storage.join(output_folder, "models", name)
        scores = ModelRun(
            spark, data_dir, RECIPES[name], output_folder, model_dir, weather
        ).validate()
        leaderboard.upsert(
            create_literal_df(
                spark, [(name, input_version, *scores.first())], _LEADERBOARD_SCHEMA
            )
        )

    completed_recipes = {
        row.recipe for row in leaderboard.read().filter(is_current).collect()
    }
    run_concurrently(
        spark,
        [
            partial(evaluate_recipe, name)
            for name in sorted(set(recipes) - completed_recipes)
        ],
    )
    sort_order = [F.desc_nulls_last("r2"), "recipe"]
    ranked_df = with_rank(
        leaderboard.read().filter(is_current), sort_order, "score_rank"
    )
    return ranked_df.select(
        "recipe", F.col("score_rank").cast("int"), "n_holdout", *SCORES
    )


def run_configured_recipe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe_path: str | None = None,
) -> DataFrame:
    """Train, validate and write a submission for a JSON recipe (the bundled example by default)."""
    if recipe_path:
        recipe_json = storage.read_text(spark, recipe_path)
    else:
        recipe_json = (
            resources.files("latewing.models")
            .joinpath("example_recipe.json")
            .read_text("utf-8")
        )
    run = ModelRun(spark, data_dir, Recipe.from_json(recipe_json), output_dir)
    run.submit()
    model = run.model
    return run.validate().select(
        F.lit(model.recipe.name).alias("recipe"),
        F.lit(model.n_train).cast("bigint").alias("n_train"),
        "n_holdout",
        F.lit(model.features.width).alias("n_features"),
        F.lit(model.regressor.best.mean_score).cast("double").alias("cv_r2"),
        *SCORES,
    )
