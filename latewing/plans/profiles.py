"""Jobs that profile the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from latewing.operators import profiling
from latewing.operators.frequencies import QUARTILES
from latewing.operators.reshape import (
    explode_endpoints,
    name_at_position,
    unpivot_categorical,
)
from latewing.sources.schemas import FLIGHTS_SCHEMA, LABEL
from latewing.sources.tables import read_flights, read_schedule

_COUNTED_COLUMNS = (
    "op_unique_carrier",
    "origin",
    "dest",
    "origin_city_name",
    "dest_city_name",
    "tail_num",
    "cancellation_code",
)
_QUANTILE_GROUPS = ("origin", "dest", "op_unique_carrier", "tail_num")

# 2^14 registers give a standard error of 0.8% for distinct count estimates.
_SKETCH_BITS = 14


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric flight column: null count, mean, stddev, quartiles, min and max."""
    numeric_columns = [
        f.name
        for f in FLIGHTS_SCHEMA
        if isinstance(f.dataType, NumericType) and f.name != "id"
    ]
    return profiling.profile_numeric_columns(
        read_flights(spark, data_dir), numeric_columns
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carriers, airports, cities, aircraft and cancellation codes by frequency."""
    return profiling.value_counts(read_flights(spark, data_dir), _COUNTED_COLUMNS)


def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and weather lookup count for historical and scheduled flights."""

    def summarize_coverage(table_name: str, flights: DataFrame) -> DataFrame:
        daily_airport_counts = (
            explode_endpoints(flights).groupBy("airport", "city", "obs_date").count()
        )
        return daily_airport_counts.agg(
            F.lit(table_name).alias("source_table"),
            F.expr("coalesce(sum(count), 0) div 2").alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count_distinct("airport").alias("n_airports"),
            F.count_distinct("city", "obs_date").alias("n_city_dates"),
        )

    schedule_coverage = summarize_coverage(
        "flight_schedule", read_schedule(spark, data_dir)
    )
    return summarize_coverage("flights", read_flights(spark, data_dir)).unionByName(
        schedule_coverage
    )


def approx_group_delay_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate delay quartiles per airport, carrier and aircraft, to a rank error of 1/accuracy."""
    q1, median, q3 = (
        F.percentile_approx(LABEL, list(QUARTILES), accuracy)[i] for i in range(3)
    )
    return (
        read_flights(spark, data_dir)
        .filter(F.col(LABEL).isNotNull())
        .select(unpivot_categorical(_QUANTILE_GROUPS), LABEL)
        .filter(F.col("category").isNotNull())
        .groupBy(name_at_position(_QUANTILE_GROUPS).alias("column_name"), "category")
        .agg(
            F.count("*").alias("n"),
            F.min(LABEL).alias("min_delay"),
            q1.alias("q1"),
            median.alias("median_delay"),
            q3.alias("q3"),
            F.max(LABEL).alias("max_delay"),
        )
    )


def approx_distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city-date, route and aircraft counts per month and overall ('all').

    The overall row merges the monthly HyperLogLog sketches, so the flights are scanned only once.
    """

    def build_sketch(*columns: str) -> Column:
        key = F.when(F.col(columns[0]).isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_agg(key, _SKETCH_BITS)

    city_date_sketches = [
        build_sketch(f"{endpoint}_city_name", "fl_date")
        for endpoint in ("origin", "dest")
    ]
    sketches = {
        "n_city_dates": F.hll_union(*city_date_sketches),
        "n_routes": build_sketch("origin", "dest"),
        "n_aircraft": build_sketch("tail_num"),
    }
    monthly_sketches = (
        read_flights(spark, data_dir)
        .groupBy(F.trunc("fl_date", "month").alias("period"))
        .agg(
            F.count("*").alias("n_flights"),
            *(s.alias(name) for name, s in sketches.items()),
        )
        .withColumn("period", F.substring(F.col("period").cast("string"), 1, 7))
    )
    overall_sketches = monthly_sketches.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("n_flights")).alias("n_flights"),
        *(F.hll_union_agg(name).alias(name) for name in sketches),
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketches]
    return monthly_sketches.unionByName(overall_sketches).select(
        "period", "n_flights", *estimates
    )
