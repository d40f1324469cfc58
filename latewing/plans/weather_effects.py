"""Jobs that analyze the effect of weather on delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.functions.weather import WEATHER_CLASSES
from latewing.operators import distribution
from latewing.operators import frequencies as freq
from latewing.operators.cleaning import complete_flights
from latewing.operators.event_weather import (
    SIDE_SUFFIXES,
    weather_timeline,
    with_event_weather,
)
from latewing.operators.hypothesis_tests import rank_sum_tests
from latewing.operators.reshape import explode_rows
from latewing.plans.weather import flights_with_daily_weather
from latewing.sources.schemas import LABEL
from latewing.sources.staging import stage
from latewing.sources.tables import read_flights, read_table, append_literal_rows

_BY_CLASS = ("side", "weather_class")
_BY_SEVERITY = ("side", "severity")

# The delay column analyzed against the weather at each flight endpoint.
_SIDE_DELAYS = {"origin": "dep_delay", "dest": "arr_delay"}


def weather_class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of departure and arrival delays for each weather class."""
    counts = stage(_count_delays_by_class(spark, data_dir)).rows
    return distribution.box_stats(counts, _BY_CLASS).select(
        *_BY_CLASS,
        F.col("n_rows").alias("n_flights"),
        F.col("n_values").alias("n_delays"),
        "q1",
        F.col("median").alias("median_delay"),
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def weather_rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delay distributions of weather classes with pairwise rank-sum tests."""
    placeholder_rows = [(side, None, None, 0) for side in _SIDE_DELAYS]
    counts = append_literal_rows(
        _count_delays_by_class(spark, data_dir), placeholder_rows
    )
    return rank_sum_tests(counts, ["side"], "weather_class", list(WEATHER_CLASSES))


def delay_by_event_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay by weather severity at origin and destination."""
    return (
        _count_delays_by_severity(spark, data_dir)
        .groupBy(*_BY_SEVERITY)
        .agg(
            freq.count().alias("n"),
            freq.mean().alias("mean_delay"),
            *freq.quartiles("q1", "median_delay", "q3"),
        )
    )


def delay_density_by_severity(
    spark: SparkSession, data_dir: str, reach: int = 60
) -> DataFrame:
    """Estimate arrival delay density within ``reach`` minutes of zero, by weather severity."""
    counts = stage(_count_delays_by_severity(spark, data_dir)).rows
    density = distribution.kernel_density(counts, _BY_SEVERITY, -reach, reach)
    return density.withColumnRenamed("point", "delay_minutes")


def _count_delays_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    side_rows = [
        (side, F.col(f"weather_{side}"), F.col(delay))
        for side, delay in _SIDE_DELAYS.items()
    ]
    endpoints = flights_with_daily_weather(spark, data_dir).select(
        explode_rows([*_BY_CLASS, "delay"], side_rows)
    )
    return freq.count_values(
        endpoints.filter("weather_class IS NOT NULL"), "delay", _BY_CLASS
    )


def _count_delays_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = weather_timeline(read_table(spark, data_dir, "weather_events"))
    flights = with_event_weather(
        complete_flights(read_flights(spark, data_dir)), timeline
    )
    side_rows = [
        (side, F.col(f"severity_{suffix}")) for side, suffix in SIDE_SUFFIXES.items()
    ]
    endpoints = flights.select(explode_rows(_BY_SEVERITY, side_rows), LABEL)
    return freq.count_values(endpoints, LABEL, _BY_SEVERITY)
