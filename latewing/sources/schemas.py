"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "arr_delay"

_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields known before departure, excluding the flight date.
_SCHEDULE_FIELDS = dict(
    mkt_unique_carrier=_STRING,
    branded_code_share=_STRING,
    mkt_carrier=_STRING,
    mkt_carrier_fl_num=_INT,
    op_unique_carrier=_STRING,
    tail_num=_STRING,
    op_carrier_fl_num=_INT,
    origin_airport_id=_LONG,
    origin=_STRING,
    origin_city_name=_STRING,
    dest_airport_id=_LONG,
    dest=_STRING,
    dest_city_name=_STRING,
    crs_dep_time=_INT,
    crs_arr_time=_INT,
    crs_elapsed_time=_DOUBLE,
    distance=_DOUBLE,
)

# Fields reported after the flight.
_OUTCOME_FIELDS = dict(
    dep_time=_DOUBLE,
    dep_delay=_DOUBLE,
    taxi_out=_DOUBLE,
    wheels_off=_DOUBLE,
    wheels_on=_DOUBLE,
    taxi_in=_DOUBLE,
    arr_time=_DOUBLE,
    arr_delay=_DOUBLE,
    actual_elapsed_time=_DOUBLE,
    air_time=_DOUBLE,
    cancelled=_DOUBLE,
    cancellation_code=_STRING,
    dup=_STRING,
    carrier_delay=_DOUBLE,
    weather_delay=_DOUBLE,
    nas_delay=_DOUBLE,
    security_delay=_DOUBLE,
    late_aircraft_delay=_DOUBLE,
    first_dep_time=_DOUBLE,
    total_add_gtime=_DOUBLE,
    longest_add_gtime=_DOUBLE,
    no_name=_STRING,
)

SCHEDULE_COLUMNS = ("fl_date", *_SCHEDULE_FIELDS)

FLIGHTS_SCHEMA = build_schema(
    id=_LONG, fl_date=_DATE, **_SCHEDULE_FIELDS, **_OUTCOME_FIELDS
)

# The schedule export stores the date as a string, usually with a time appended.
FLIGHT_SCHEDULE_SCHEMA = build_schema(fl_date=_STRING, **_SCHEDULE_FIELDS)

FLIGHT_CSV_LINES_SCHEMA = build_schema(
    file_name=_STRING, line_no=_LONG, raw_line=_STRING
)

WEATHER_EVENTS_SCHEMA = build_schema(
    iata_code=_STRING,
    start_time_utc=_TIMESTAMP,
    end_time_utc=_TIMESTAMP,
    time_zone=_STRING,
    event_type=_STRING,
    severity=_STRING,
)

DAILY_WEATHER_SCHEMA = build_schema(city=_STRING, obs_date=_DATE, conditions=_STRING)

WEATHER_RESPONSES_SCHEMA = build_schema(
    response_id=_LONG,
    city=_STRING,
    obs_date=_DATE,
    fetched_at=_TIMESTAMP,
    status_code=_INT,
    body=_STRING,
)

PASSENGERS_SCHEMA = build_schema(
    unique_carrier=_STRING,
    origin=_STRING,
    dest=_STRING,
    report_year=_INT,
    report_month=_INT,
    departures_performed=_DOUBLE,
    seats=_DOUBLE,
    passengers=_DOUBLE,
)

FUEL_CONSUMPTION_SCHEMA = build_schema(
    unique_carrier=_STRING,
    report_year=_INT,
    report_month=_INT,
    total_gallons=_DOUBLE,
    total_cost=_DOUBLE,
)

EMBEDDINGS_SCHEMA = build_schema(
    vec_id=_LONG, embedding=ArrayType(FloatType()), label=_INT
)

# Maps alternative header names in CSV exports to schema column names.
HEADER_ALIASES = {"date": "obs_date"}

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "flight_schedule": FLIGHT_SCHEDULE_SCHEMA,
    "flight_csv_lines": FLIGHT_CSV_LINES_SCHEMA,
    "weather_events": WEATHER_EVENTS_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "weather_responses": WEATHER_RESPONSES_SCHEMA,
    "passengers": PASSENGERS_SCHEMA,
    "fuel_consumption": FUEL_CONSUMPTION_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}
