"""Feature engineering and feature selection jobs.

Estimators are fitted on training flights only, unless a job states otherwise.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.features import history, indicators, schedule
from latewing.features.weather import DailyWeather, Weather
from latewing.models.catalog import FINAL, NUM_TOP_ROUTES
from latewing.models.run import SUBMISSION_KEYS
from latewing.operators import profiling, trends
from latewing.operators.cleaning import complete_flights, select_pre_departure_columns
from latewing.operators.prior_history import with_prior_delays
from latewing.operators.sampling import is_holdout, training_flights
from latewing.sources.schemas import LABEL
from latewing.sources.tables import read_flights, read_schedule

# In-sample statistics group by date, whereas model features group by hour.
OWN_GROUP_STATS = history.GroupStats(
    tuple("fl_date" if key == "hour" else key for key in history.ALL_KEYS),
    fall_back=False,
)


def schedule_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, time-of-day, haul and city-pair features from pre-departure columns."""
    steps = [
        schedule.ScheduledTimestamps(),
        schedule.Calendar(),
        schedule.DecimalHours(),
        schedule.CityPair(),
    ]
    flights = select_pre_departure_columns(read_flights(spark, data_dir))
    timestamp_columns = [f"fl_date_{name}" for name in schedule.CLOCK_COLUMNS]
    columns = [
        *timestamp_columns,
        "month",
        "day",
        "hour",
        *schedule.HOUR_COLUMNS,
        "haul",
    ]
    return (
        PipelineModel(steps)
        .transform(flights)
        .select("id", *columns, schedule.CITY_PAIR)
    )


def prior_delay_features(
    spark: SparkSession, data_dir: str, lag_days: int = 7
) -> DataFrame:
    """Compute historical delay statistics for each flight's airports, route, carrier and aircraft.

    The window ends ``lag_days`` before the flight, so the features are available at planning time.
    """
    flights = read_flights(spark, data_dir)
    enriched_df = with_prior_delays(flights, flights, lag_days)
    return enriched_df.select("id", *enriched_df.columns[len(flights.columns) :])


def schedule_prior_delays(
    spark: SparkSession, data_dir: str, lag_days: int = 7
) -> DataFrame:
    """Compute the same features as ``prior_delay_features`` for scheduled flights."""
    schedule_df = read_schedule(spark, data_dir)
    enriched_df = with_prior_delays(
        schedule_df, read_flights(spark, data_dir), lag_days
    )
    return enriched_df.select(
        *SUBMISSION_KEYS, *enriched_df.columns[len(schedule_df.columns) :]
    )


def route_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each flight's route by mean training delay, for all routes and the busiest."""
    flights = read_flights(spark, data_dir)
    route_encoder = history.GroupMean(output="route_mean").fit(
        training_flights(flights)
    )
    top_route_encoder = route_encoder.most_frequent(
        NUM_TOP_ROUTES, output="top_route_mean"
    )
    routes = complete_flights(flights).select(
        "id", is_holdout().alias("is_holdout"), *route_encoder.keys
    )
    return (
        PipelineModel([route_encoder, top_route_encoder])
        .transform(routes)
        .drop(*route_encoder.keys)
    )


def route_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay on the route mean for the busiest routes, per training and holdout split."""
    by_split = _encode_top_route_flights(spark, data_dir).groupBy("is_holdout")
    return by_split.agg(F.count("*").alias("n"), *trends.line("route_mean", LABEL))


def delay_by_route_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay on the busiest routes by split and one-minute bin of the route mean."""
    return (
        _encode_top_route_flights(spark, data_dir)
        .groupBy(
            "is_holdout", F.floor("route_mean").cast("int").alias("route_mean_from")
        )
        .agg(F.count("*").alias("n"), F.avg(LABEL).alias("mean_delay"))
    )


def traffic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each scheduled flight's airports using the training flights."""
    encoder = history.Traffic().fit(training_flights(read_flights(spark, data_dir)))
    encoded_df = encoder.transform(read_schedule(spark, data_dir))
    return encoded_df.select(*SUBMISSION_KEYS, *history.TRAFFIC_COLUMNS)


def group_stats_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete flights with five training delay statistics for each of 14 grouping keys."""
    encoded_df = _encode_group_stats(spark, data_dir)
    return encoded_df.select("id", "is_holdout", *history.GroupStats().outputs)


def own_group_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample group delay statistics for each complete flight, with no holdout."""
    flights = read_flights(spark, data_dir)
    weather = Weather.read(spark, data_dir)
    return with_own_group_stats(flights, weather).select("id", *OWN_GROUP_STATS.outputs)


def with_own_group_stats(flights: DataFrame, weather: Weather) -> DataFrame:
    """Return the complete flights with the ``OWN_GROUP_STATS`` columns added.

    The standard deviation is 0 for an aircraft, airport or city with only one flight.
    """
    key_pipeline = PipelineModel(
        [schedule.Calendar(haul_scheme="plausible"), DailyWeather(weather)]
    )
    keyed_df = key_pipeline.transform(complete_flights(flights))
    std_fallbacks = {
        f"{key}_delay_std": 0.0 for key in (*history.PLACE_KEYS, "tail_num")
    }
    return replace(OWN_GROUP_STATS.fit(keyed_df), fallbacks=std_fallbacks).transform(
        keyed_df
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate schedule and group-statistic features with arrival delay on the training set."""
    train_df = _encode_group_stats(spark, data_dir).filter(~is_holdout())
    feature_columns = [
        *schedule.NUMERIC_SCHEDULE_COLUMNS,
        *schedule.CALENDAR_COLUMNS,
        *history.GroupStats().outputs,
    ]
    return trends.label_correlations(train_df, feature_columns, LABEL)


def final_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final model's 31 features from the schedule, weather events and route history."""
    flights = read_flights(spark, data_dir)
    weather = Weather.read(spark, data_dir)
    feature_model = FINAL.fit_features(flights, weather)
    features_df = feature_model.transform(complete_flights(flights), weather)
    return features_df.select(
        "id", is_holdout().alias("is_holdout"), LABEL, *feature_model.names
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ordered one-hot vocabulary so that every batch has the same columns."""
    train_df = training_flights(_with_categories(read_flights(spark, data_dir)))
    return indicators.build_flight_encoder().fit(train_df).vocabulary()


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each complete flight's categories and return the nonzero indices."""
    flights = _with_categories(read_flights(spark, data_dir))
    encoder = indicators.build_flight_encoder().fit(training_flights(flights))
    width = F.lit(encoder.width).alias("width")
    encoded_df = encoder.transform(complete_flights(flights))
    return encoded_df.select(
        "id", is_holdout().alias("is_holdout"), width, *encoder.outputs
    )


def carrier_indicator_table(
    spark: SparkSession, data_dir: str, column: str = "op_unique_carrier"
) -> DataFrame:
    """Replace a categorical column with one 0/1 indicator per value, fitted on all flights."""
    flights = read_flights(spark, data_dir)
    return (
        indicators.NamedIndicators(column, replace=True).fit(flights).transform(flights)
    )


def schedule_indicator_table(
    spark: SparkSession, data_dir: str, column: str = "op_unique_carrier"
) -> DataFrame:
    """Add a named 0/1 indicator to scheduled flights for each category seen in training."""
    train_df = training_flights(read_flights(spark, data_dir))
    encoder = indicators.NamedIndicators(column).fit(train_df)
    schedule_df = read_schedule(spark, data_dir).select(
        *dict.fromkeys([*SUBMISSION_KEYS, column])
    )
    return encoder.transform(schedule_df)


def category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear only in the training set or only in the schedule."""
    train_df = _with_categories(training_flights(read_flights(spark, data_dir)))
    schedule_df = _with_categories(read_schedule(spark, data_dir))
    return profiling.find_category_mismatches(
        train_df, schedule_df, indicators.CATEGORY_COLUMNS
    )


def _encode(flights: DataFrame, *steps) -> DataFrame:
    """Fit ``steps`` on training flights, transform all complete flights and add ``is_holdout``."""
    pipeline_model = Pipeline(stages=list(steps)).fit(training_flights(flights))
    return pipeline_model.transform(complete_flights(flights)).withColumn(
        "is_holdout", is_holdout()
    )


def _encode_top_route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    step = history.GroupMean(limit=NUM_TOP_ROUTES, output="route_mean")
    return _encode(read_flights(spark, data_dir), step).filter("has_route_mean = 1")


def _encode_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = [
        schedule.Calendar(),
        DailyWeather(Weather.read(spark, data_dir)),
        history.GroupStats(),
    ]
    return _encode(read_flights(spark, data_dir), *steps)


def _with_categories(flights: DataFrame) -> DataFrame:
    return PipelineModel([schedule.Calendar(), schedule.CityPair()]).transform(flights)
