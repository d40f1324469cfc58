"""Jobs that train, save and validate the linear models.

Each returns its holdout metrics. Jobs that also apply their model write a prediction for every
scheduled flight to ``submission`` in the output directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.functions.clock import clock_hour
from latewing.models.catalog import FINAL, RECIPES
from latewing.models.recipe import PREDICTION, DelayModel
from latewing.models.run import ModelRun, score
from latewing.operators.scoring import SCORES
from latewing.sources.schemas import LABEL
from latewing.sources.tables import create_literal_df

_N_TOP_FEATURES = 5


def ridge_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the final model's alpha by 5-fold cross-validation and return the validation curve."""
    regressor = ModelRun(spark, data_dir, FINAL, output_dir).model.regressor
    cv_results = [
        (
            round(math.log10(trial.setting["alpha"])),
            trial.setting["alpha"],
            trial.mean_score,
            min(trial.scores, default=None),
            max(trial.scores, default=None),
            trial == regressor.best,
        )
        for trial in regressor.trials
    ]
    metrics_ddl = "mean_r2 double, min_r2 double, max_r2 double"
    return create_literal_df(
        spark, cv_results, f"exponent int, alpha double, {metrics_ddl}, is_best boolean"
    )


def final_model_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, tune, save and validate the final model: ridge on schedule, weather and route."""
    return _ridge_summary(ModelRun(spark, data_dir, FINAL, output_dir))


def final_model_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict delays for all scheduled flights with the saved final model and write the submission.

    A model in ``model_dir`` is used without retraining. Otherwise one is trained first, unless the
    output directory already contains a model trained on the same input tables.
    """
    return ModelRun(
        spark, data_dir, FINAL, output_dir, model_dir, retrain=not model_dir
    ).submit()


def final_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the final model's coefficients, ranking the top standardized features by magnitude."""
    regressor = ModelRun(spark, data_dir, FINAL, output_dir).model.regressor
    scaled_features = [name for name in regressor.weights if name not in FINAL.unscaled]
    ranked_features = sorted(
        scaled_features, key=lambda name: (-abs(regressor.weights[name]), name)
    )
    ranks = {
        name: rank
        for rank, name in enumerate(ranked_features[:_N_TOP_FEATURES], start=1)
    }
    coefficients = {**regressor.weights, "intercept": regressor.intercept}
    rows = [
        (name, coefficient, ranks.get(name))
        for name, coefficient in coefficients.items()
    ]
    return create_literal_df(
        spark, rows, "feature string, coefficient double, importance_rank int"
    )


def distance_baseline_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply the baseline regression of delay (clipped at zero) on distance."""
    return _linear_fit_summary(
        _train_and_submit(spark, data_dir, "distance", output_dir), distance="slope"
    )


def late_only_distance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply a linear regression of delay on distance for late flights."""
    run = _train_and_submit(spark, data_dir, "late_only_distance", output_dir)
    return _linear_fit_summary(run, distance="slope")


def airport_size_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply a model of normalized delay on traffic volume at both airports."""
    run = _train_and_submit(spark, data_dir, "airport_size", output_dir)
    return _linear_fit_summary(
        run, outbound_flights="outbound_weight", inbound_flights="inbound_weight"
    )


def route_mean_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the busiest routes and their mean delays, and validate it on all routes."""
    run = ModelRun(spark, data_dir, RECIPES["route_mean"], output_dir)
    n_fitted = F.lit(run.model.n_fitted).cast("bigint").alias("n_fitted")
    count_columns = [_n_train_column(run.model), n_fitted, "n_holdout"]
    return run.validate().select(*count_columns, *_tuning_columns(run.model), *SCORES)


def weather_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and validate a model on schedule and weather events, and report its coefficients."""
    run = ModelRun(spark, data_dir, RECIPES["weather"], output_dir)
    run.report("weights", run.model.regressor.weights)
    return _ridge_summary(run)


def late_only_weather_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply the weather model for late flights, and report its coefficients."""
    run = _train_and_submit(spark, data_dir, "late_only_weather", output_dir)
    run.report("weights", run.model.regressor.weights)
    return _ridge_summary(run)


def time_of_day_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply a polynomial model on scheduled departure and arrival hours."""
    return _ridge_summary(_train_and_submit(spark, data_dir, "time_of_day", output_dir))


def time_of_day_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the time-of-day model's predictions with actual holdout delays by departure hour."""
    run = ModelRun(spark, data_dir, RECIPES["time_of_day"], output_dir)
    return (
        run.model.predict(run.recipe.holdout_flights(run.flights))
        .groupBy(clock_hour(F.col("crs_dep_time")).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.avg(LABEL).alias("mean_delay"),
            F.avg(PREDICTION).alias("mean_predicted_delay"),
        )
    )


def time_of_day_normalized_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply a polynomial regression of normalized delay on time of day.

    Tuning scores predictions on the original scale, in minutes.
    """
    return _ridge_summary(
        _train_and_submit(spark, data_dir, "time_of_day_normalized", output_dir)
    )


def one_hot_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply a wide ridge model on weather and one-hot encoded categories."""
    return _wide_summary(
        _train_and_submit(spark, data_dir, "one_hot_ridge", output_dir)
    )


def late_only_one_hot_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, validate and apply the one-hot ridge model for late flights."""
    return _wide_summary(
        _train_and_submit(spark, data_dir, "late_only_one_hot_ridge", output_dir)
    )


def airport_stats_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and validate a small model on both airports' historical delay mean and dispersion."""
    return _ridge_summary(
        ModelRun(spark, data_dir, RECIPES["airport_stats"], output_dir)
    )


def group_stats_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and validate a model on per-group delay statistics for 14 flight attributes."""
    return _ridge_summary(
        ModelRun(spark, data_dir, RECIPES["group_stats_ridge"], output_dir)
    )


def group_stats_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure overfitting by scoring an unregularized group statistics model on train and holdout.

    Training R^2 is computed both during fitting and from the saved model's predictions, and the
    job fails if the two values disagree.
    """
    run = ModelRun(spark, data_dir, RECIPES["group_stats_least_squares"], output_dir)
    train_flights = run.recipe.training_flights(run.flights)
    metrics_df = score(run.model.predict(train_flights, run.weather))
    metrics = metrics_df.first()
    fit_r2 = run.model.regressor.training_r2
    if fit_r2 is not None and not math.isclose(fit_r2, metrics.r2, abs_tol=1e-6):
        raise RuntimeError(
            f"The fit scored {fit_r2}, but its predictions score {metrics.r2}."
        )
    train_summary = create_literal_df(spark, [metrics], metrics_df.schema).selectExpr(
        "'train' AS side", "*"
    )
    return train_summary.unionByName(
        score(run.predict_holdout()).selectExpr("'holdout' AS side", "*")
    )


def _train_and_submit(
    spark: SparkSession, data_dir: str, recipe: str, output_dir: str | None
) -> ModelRun:
    run = ModelRun(spark, data_dir, RECIPES[recipe], output_dir)
    run.submit()
    return run


def _ridge_summary(run: ModelRun, *extra_columns: Column) -> DataFrame:
    model = run.model
    return run.validate().select(
        _n_train_column(model),
        "n_holdout",
        *extra_columns,
        *_tuning_columns(model),
        *SCORES,
    )


def _wide_summary(run: ModelRun) -> DataFrame:
    return _ridge_summary(run, F.lit(run.model.features.width).alias("n_features"))


def _linear_fit_summary(run: ModelRun, **coefficient_aliases: str) -> DataFrame:
    regressor = run.model.regressor
    coefficients = [
        F.lit(regressor.weights[feature]).alias(name)
        for feature, name in coefficient_aliases.items()
    ]
    coefficients.append(F.lit(regressor.intercept).alias("intercept"))
    return run.validate().select(
        _n_train_column(run.model), "n_holdout", *coefficients, *SCORES
    )


def _n_train_column(model: DelayModel) -> Column:
    return F.lit(model.n_train).cast("bigint").alias("n_train")


def _tuning_columns(model: DelayModel) -> list[Column]:
    best_trial = model.regressor.best
    tuning_results = {
        "alpha": best_trial.setting["alpha"],
        "cv_r2": best_trial.mean_score,
    }
    return [
        F.lit(value).cast("double").alias(name)
        for name, value in tuning_results.items()
    ]
