"""Structured Streaming jobs that incrementally update tables from incoming files.

Records can arrive months late and must still be counted, so no job sets a watermark. State is one
small row per key, and hot keys are partially aggregated in each task before the state update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from latewing.features.weather import Weather
from latewing.functions.clock import scheduled_epoch_minutes, scheduled_times
from latewing.models.catalog import FINAL
from latewing.models.recipe import PREDICTION
from latewing.models.run import SUBMISSION_KEYS, ModelRun
from latewing.operators.cleaning import complete_flights, is_late
from latewing.operators.daily_weather import (
    CITY_DAY_KEY,
    latest_conditions_agg,
    parse_responses,
)
from latewing.operators.event_weather import (
    WEATHER_VALUES,
    inner_join_event_weather,
    clip_events_to_flight_range,
    weather_timeline,
)
from latewing.operators.reshape import explode_rows
from latewing.sources.restartable import KeyedTable
from latewing.sources.schemas import LABEL, build_schema
from latewing.sources.staging import stage
from latewing.sources.tables import read_schedule, stream_table, with_schedule_date
from latewing.streaming.sinks import append_available, merge_available, upsert_available

_SLOT_KEYS = ("side", "airport", "local_time")
_SLOT_WEATHER_SCHEMA = build_schema(
    side=StringType(),
    airport=StringType(),
    local_time=TimestampNTZType(),
    n_flights=LongType(),
    **dict.fromkeys(WEATHER_VALUES, IntegerType()),
)


def stream_score_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming scheduled flights using the saved final model and the available weather.

    Restarts reuse the saved model. Each micro-batch is joined only to the weather for its dates.
    """
    run = ModelRun(spark, data_dir, FINAL, output_dir, model_dir, retrain=False)
    # Training prepares its weather for all years, so micro-batches use a separate instance.
    model = run.model
    weather = Weather.read(spark, data_dir)
    schedule_stream = with_schedule_date(
        stream_table(spark, data_dir, "flight_schedule")
    )
    schema = schedule_stream.select(*SUBMISSION_KEYS).schema.add(
        PREDICTION, DoubleType()
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.predict(batch_df, weather.around(batch_df))

    return append_available(schedule_stream, score_batch, schema, run.folder)


def stream_schedule_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weather for the scheduled departure and arrival slots covered by incoming events.

    Each micro-batch is flattened into a timeline, so a slot matches one row even if events overlap.
    Flags and severities only increase, which makes the merge idempotent and order-independent.
    """
    schedule = read_schedule(spark, data_dir)
    times = scheduled_times()
    minutes = scheduled_epoch_minutes()
    endpoints = [(side, F.col(side), times[side], minutes[side]) for side in times]
    flight_slots = schedule.select(explode_rows([*_SLOT_KEYS, "minute"], endpoints))
    slots = stage(
        flight_slots.groupBy(*_SLOT_KEYS, "minute").agg(F.count("*").alias("n_flights"))
    ).rows

    def merge_events(events: DataFrame, table: KeyedTable) -> DataFrame:
        timeline = weather_timeline(clip_events_to_flight_range(events, schedule))
        day_bounds = timeline.rows.agg(F.min("day"), F.max("day") + 1).first()
        start, end = (
            F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")
            for day in day_bounds
        )
        # Prune both scans to the micro-batch's date range.
        in_batch_range = F.col("local_time").between(start, end)
        updates = inner_join_event_weather(slots.filter(in_batch_range), timeline)
        existing = table.read(among=in_batch_range)
        previous = existing.select(
            *_SLOT_KEYS, F.struct(*WEATHER_VALUES).alias("earlier")
        )
        max_values = {
            name: F.greatest(name, f"earlier.{name}") for name in WEATHER_VALUES
        }
        return updates.join(previous, list(_SLOT_KEYS), "left").withColumns(max_values)

    event_stream = stream_table(spark, data_dir, "weather_events")
    return merge_available(
        event_stream, merge_events, _SLOT_WEATHER_SCHEMA, _SLOT_KEYS, output_dir
    )


def stream_route_delay_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-route delay statistics from complete flight records."""
    route_keys = ("origin", "dest")
    stats = (
        complete_flights(stream_table(spark, data_dir, "flights"))
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(LABEL).alias("mean_delay"),
            F.stddev_samp(LABEL).alias("std_delay"),
            F.min(LABEL).alias("min_delay"),
            F.max(LABEL).alias("max_delay"),
            F.max("fl_date").alias("last_date"),
        )
    )
    return upsert_available(stats, route_keys, output_dir)


def stream_airport_daily_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily traffic, taxi time and delays per airport; late data updates past days."""
    airport_day_keys = ("origin", "fl_date")
    daily_stats = (
        stream_table(spark, data_dir, "flights")
        .groupBy(*airport_day_keys)
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.count_if(F.col("dep_delay") > 0).alias("n_late_departures"),
            F.count_if(is_late()).alias("n_late_arrivals"),
            F.avg("taxi_out").alias("mean_taxi_out"),
            F.avg(LABEL).alias("mean_arr_delay"),
        )
    )
    return upsert_available(daily_stats, airport_day_keys, output_dir)


def stream_weather_fetch_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetch attempts, failures and the latest conditions for each city and day.

    A response can be redelivered at any time, so the deduplication state retains every response ID.
    """
    status = (
        parse_responses(stream_table(spark, data_dir, "weather_responses"))
        .dropDuplicates(["response_id"])
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("conditions").isNull()).alias("n_failed"),
            F.max("fetched_at").alias("last_fetched_at"),
            latest_conditions_agg().alias("conditions"),
        )
    )
    return upsert_available(status, CITY_DAY_KEY, output_dir)
