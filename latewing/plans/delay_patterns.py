"""Jobs that analyze delays by month, hour, airport traffic and flight phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.functions import clock
from latewing.operators import frequencies as freq
from latewing.operators import trends
from latewing.operators.hypothesis_tests import one_way_anova
from latewing.operators.reshape import explode_rows
from latewing.sources.schemas import LABEL
from latewing.sources.tables import read_flights, append_literal_rows

# (measure, time column to bucket by hour)
_HOURLY_PROFILES = (
    ("taxi_out", "dep_time"),
    ("taxi_in", "arr_time"),
    ("taxi_out", "crs_dep_time"),
    ("arr_delay", "crs_dep_time"),
    ("arr_delay", "crs_arr_time"),
)

# (measure, traffic direction, airport column to count traffic by)
_TRAFFIC_TRENDS = (
    ("taxi_out", "outbound", "origin"),
    ("taxi_in", "inbound", "dest"),
    ("arr_delay", "outbound", "origin"),
    ("arr_delay", "inbound", "dest"),
)

# Late-flight cohort -> (cohort predicate, {subset name: subset predicate})
_LATE_FLIGHTS = {
    "late_arrivals": (
        "arr_delay > 0",
        {"also_left_late": "dep_delay > 0", "left_as_late": "dep_delay >= arr_delay"},
    ),
    "late_departures": (
        "dep_delay > 0",
        {"made_up_time": "arr_delay <= dep_delay", "arrived_on_time": "arr_delay <= 0"},
    ),
}


def monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics by calendar month across all years."""
    return (
        freq.count_values(_read_delays_with_month(spark, data_dir), LABEL, ["month"])
        .groupBy("month")
        .agg(
            freq.count().alias("n"),
            freq.mean().alias("mean_delay"),
            freq.median().alias("median_delay"),
            freq.stddev().alias("std_delay"),
        )
    )


def monthly_delay_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of arrival delay by month and fit a linear trend across months."""
    by_month = _read_delays_with_month(spark, data_dir).groupBy(
        F.col("month").alias("x")
    )
    anova_df = one_way_anova(
        trends.fit_pooled_regression(by_month.agg(*trends.group_moments(LABEL)))
    )
    n_months = F.col("n_groups").cast("int").alias("n_months")
    return anova_df.select(
        "n", n_months, "f_statistic", "p_value", "slope", "intercept"
    )


def taxi_and_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi times and arrival delay by hour of day."""
    profiles = [
        (measure, time_column, clock.clock_hour(F.col(time_column)), F.col(measure))
        for measure, time_column in _HOURLY_PROFILES
    ]
    return (
        read_flights(spark, data_dir)
        .select(explode_rows(["measure", "clock", "hour", "minutes"], profiles))
        .dropna()
        .groupBy("measure", "clock", "hour")
        .agg(F.count("*").alias("n"), F.avg("minutes").alias("mean_minutes"))
    )


def traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress taxi times and arrival delay on airport traffic, with one observation per flight."""
    observations = [
        (measure, direction, F.col(airport_column), F.col(measure))
        for measure, direction, airport_column in _TRAFFIC_TRENDS
    ]
    airport_stats = (
        read_flights(spark, data_dir)
        .select(
            explode_rows(["measure", "traffic", "airport", "minutes"], observations)
        )
        .groupBy("measure", "traffic", "airport")
        .agg(F.count("*").alias("x"), *trends.group_moments("minutes"))
    )
    placeholder_rows = [
        (*trend[:2], None, 0, 0, None, 0.0) for trend in _TRAFFIC_TRENDS
    ]
    fits = trends.fit_pooled_regression(
        append_literal_rows(airport_stats, placeholder_rows), ["measure", "traffic"]
    )
    return fits.select("measure", "traffic", "n", "slope", "intercept", "r2")


def delay_origin_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many late arrivals departed late and how many late departures recovered."""
    agg_exprs = []
    for cohort, (cohort_predicate, subsets) in _LATE_FLIGHTS.items():
        n_cohort = F.count_if(F.expr(cohort_predicate))
        counts = {
            name: F.count_if(F.expr(cohort_predicate) & F.expr(predicate))
            for name, predicate in subsets.items()
        }
        agg_exprs.append(n_cohort.alias(f"n_{cohort}"))
        agg_exprs += [count.alias(f"n_{name}") for name, count in counts.items()]
        agg_exprs += [
            F.try_divide(n, n_cohort).alias(f"share_{name}")
            for name, n in counts.items()
        ]
    return read_flights(spark, data_dir).agg(*agg_exprs)


def speed_vs_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress flight speed, in miles per minute, on departure delay."""
    speed = F.try_divide("distance", "air_time")
    delay = F.col("dep_delay")
    has_speed_and_delay = speed.isNotNull() & delay.isNotNull()
    return (
        read_flights(spark, data_dir)
        .select(
            F.when(has_speed_and_delay, speed).alias("speed"),
            F.when(has_speed_and_delay, delay).alias("delay"),
        )
        .agg(
            F.count("speed").alias("n"),
            F.count_if(F.col("speed").isNull()).alias("n_left_out"),
            F.avg("speed").alias("mean_speed"),
            *trends.line("delay", "speed"),
        )
    )


def takeoff_hours_by_haul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count takeoffs by haul class and hour, and flag each class's peak hour, including ties."""
    haul = clock.haul_class(F.col("crs_elapsed_time"), clock.HAUL_SCHEMES["named"])
    return (
        read_flights(spark, data_dir)
        .filter("crs_elapsed_time IS NOT NULL AND wheels_off IS NOT NULL")
        .groupBy(
            haul.alias("haul"),
            clock.nearest_hour(F.col("wheels_off")).alias("takeoff_hour"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "is_peak", F.col("n") == F.max("n").over(Window.partitionBy("haul"))
        )
    )


def _read_delays_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_flights(spark, data_dir).filter(F.col(LABEL).isNotNull())
    return flights.select(F.month("fl_date").alias("month"), LABEL)
