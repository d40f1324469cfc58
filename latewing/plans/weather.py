"""Jobs that prepare weather data and join it to flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.functions.clock import MINUTES_PER_DAY
from latewing.functions.places import station_code
from latewing.operators import daily_weather, event_weather
from latewing.operators.daily_weather import CITY_DAY_KEY, DAILY_WEATHER_COLUMNS
from latewing.operators.profiling import crosstab
from latewing.operators.ranking import get_top_n
from latewing.operators.reshape import explode_endpoints
from latewing.sources import schemas, storage
from latewing.sources.csv_files import read_csv, write_csv
from latewing.sources.restartable import KeyedTable
from latewing.sources.staging import stage
from latewing.sources.tables import read_flights, read_schedule, read_table, write_table


def select_weather_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_airports: int = 100,
) -> DataFrame:
    """Select the busiest airports, write their weather events and return coverage statistics."""
    traffic = explode_endpoints(read_flights(spark, data_dir)).groupBy("airport")
    counts = traffic.agg(F.count("*").alias("n_endpoints"))
    top_airports = get_top_n(
        counts, [F.desc("n_endpoints"), "airport"], n_airports, "traffic_rank"
    )
    running_total = F.sum("n_endpoints").over(Window.orderBy("traffic_rank"))
    stations = stage(top_airports.withColumn("covered_endpoints", running_total)).rows

    # Both broadcast tables have at most n_airports rows.
    codes = F.broadcast(stations.select(F.col("airport").alias("iata_code")))
    station_events = write_table(
        read_table(spark, data_dir, "weather_events").join(codes, "iata_code", "semi"),
        storage.resolve_output_folder(spark, output_dir),
        "weather_events",
    )
    event_counts = station_events.groupBy(F.col("iata_code").alias("airport")).count()
    return stations.join(F.broadcast(event_counts), "airport", "left").select(
        "airport",
        "traffic_rank",
        station_code(F.col("airport")).alias("station_code"),
        "n_endpoints",
        "covered_endpoints",
        F.zeroifnull("count").alias("n_events"),
    )


def prepare_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw UTC events to local-time intervals with type flags and a severity level."""
    return event_weather.prepare_events(read_table(spark, data_dir, "weather_events"))


def airport_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping events into intervals of constant weather per airport and day."""
    timeline = event_weather.weather_timeline(
        read_table(spark, data_dir, "weather_events")
    )
    day_start = F.col("day") * MINUTES_PER_DAY
    return timeline.rows.select(
        "iata_code",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.col("start") - day_start).cast("int").alias("start_minute"),
        (F.col("stop") - day_start).cast("int").alias("stop_minute"),
        *(
            value.alias(name)
            for name, value in event_weather.unpack_weather("weather").items()
        ),
    ).filter(F.greatest(*event_weather.WEATHER_VALUES) > 0)


def attach_event_weather(
    spark: SparkSession, data_dir: str, roll_overnight: bool = False
) -> DataFrame:
    """Enrich each flight with origin weather at departure and destination weather at arrival."""
    flights = read_flights(spark, data_dir)
    events = read_table(spark, data_dir, "weather_events")
    timeline = event_weather.weather_timeline(
        event_weather.clip_events_to_flight_range(events, flights)
    )
    enriched = event_weather.with_event_weather(flights, timeline, roll_overnight)
    return enriched.select("id", *event_weather.EVENT_WEATHER_COLUMNS)


def event_type_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather events for every combination of raw event type and severity values."""
    return crosstab(
        read_table(spark, data_dir, "weather_events"), "event_type", "severity"
    )


def plan_weather_lookups(
    spark: SparkSession, data_dir: str, n_batches: int = 5
) -> DataFrame:
    """List city-days missing weather for historical and scheduled flights, in balanced batches."""
    columns = ["fl_date", "origin", "origin_city_name", "dest", "dest_city_name"]
    historical = read_flights(spark, data_dir)
    scheduled = read_schedule(spark, data_dir)
    flights = historical.select(columns).unionByName(scheduled.select(columns))
    existing_weather = read_table(spark, data_dir, "daily_weather")
    return daily_weather.find_missing_city_days(flights, existing_weather, n_batches)


def extract_daily_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_shards: int = 5
) -> DataFrame:
    """Parse stored weather API responses into one row per city-day and write CSV shards."""
    latest = daily_weather.get_latest_conditions(
        read_table(spark, data_dir, "weather_responses")
    )
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir), "daily_weather.csv"
    )
    write_csv(latest.repartition(n_shards), path)
    return read_csv(spark, path, schemas.DAILY_WEATHER_SCHEMA, multiline=True)


def merge_daily_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched weather into a copy of the daily table and report each row's merge outcome.

    The copy is created on the first run. Later runs with the same output folder merge into it, and
    merging the same responses is idempotent.
    """
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir), "daily_weather"
    )
    table = KeyedTable(spark, path, schemas.DAILY_WEATHER_SCHEMA, CITY_DAY_KEY)
    if not table.exists():
        table.upsert(
            read_table(spark, data_dir, "daily_weather").dropDuplicates(
                list(CITY_DAY_KEY)
            )
        )

    responses = read_table(spark, data_dir, "weather_responses")
    changes = stage(daily_weather.get_weather_upserts(table.read(), responses))
    if changes.n_rows:
        table.upsert(changes.rows)
    outcomes = changes.rows.drop("conditions")
    return (
        table.read()
        .join(outcomes, list(CITY_DAY_KEY), "left")
        .fillna({"outcome": "kept"})
    )


def attach_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight with the daily conditions and weather class at origin and destination."""
    calendar = daily_weather.weather_calendar(
        read_table(spark, data_dir, "daily_weather")
    )
    enriched = daily_weather.with_daily_weather(read_flights(spark, data_dir), calendar)
    return enriched.select("id", *DAILY_WEATHER_COLUMNS)


def flights_with_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather and delays for flights with a daily weather record at both endpoints."""
    calendar = daily_weather.weather_calendar(
        read_table(spark, data_dir, "daily_weather")
    )
    matched = daily_weather.inner_join_daily_weather(
        read_flights(spark, data_dir), calendar
    )
    return matched.select(
        "id", "fl_date", *DAILY_WEATHER_COLUMNS, "dep_delay", "arr_delay"
    )
