"""Factories for test rows and data directories. All airports, cities and aircraft are fictional."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from latewing.operators.cleaning import REQUIRED_COLUMNS
from latewing.sources.schemas import SCHEDULE_COLUMNS, TABLE_SCHEMAS

_DEFAULT_FLIGHT = {
    "fl_date": date(2019, 6, 1),
    "mkt_unique_carrier": "ZZ",
    "branded_code_share": "ZZ",
    "mkt_carrier": "ZZ",
    "mkt_carrier_fl_num": 12,
    "op_unique_carrier": "ZZ",
    "tail_num": "Z1",
    "op_carrier_fl_num": 12,
    "origin_airport_id": 1,
    "origin": "AAA",
    "origin_city_name": "Aville, AA",
    "dest_airport_id": 2,
    "dest": "BBB",
    "dest_city_name": "Btown, BB",
    "crs_dep_time": 1000,
    "crs_arr_time": 1200,
    "crs_elapsed_time": 120.0,
    "distance": 700.0,
    "dep_time": 1000.0,
    "dep_delay": 0.0,
    "taxi_out": 10.0,
    "wheels_off": 1010.0,
    "wheels_on": 1150.0,
    "taxi_in": 10.0,
    "arr_time": 1200.0,
    "arr_delay": 0.0,
    "actual_elapsed_time": 120.0,
    "air_time": 100.0,
    "cancelled": 0.0,
}

_ROUTE_COLUMNS = [
    name for name in SCHEDULE_COLUMNS if name.startswith(("origin", "dest"))
]

# Table name -> (columns to inject nulls into, key columns to skew).
_DIRTY_DATA_SPECS = {
    "flights": (
        [
            *REQUIRED_COLUMNS,
            "crs_elapsed_time",
            "mkt_carrier_fl_num",
            "op_carrier_fl_num",
        ],
        [*_ROUTE_COLUMNS, "fl_date", "op_unique_carrier"],
    ),
    "flight_schedule": (
        ["tail_num", "crs_elapsed_time", "mkt_carrier_fl_num"],
        _ROUTE_COLUMNS,
    ),
    "weather_events": (
        ["iata_code", "end_time_utc", "time_zone", "event_type", "severity"],
        ["iata_code"],
    ),
    "daily_weather": (["conditions"], []),
    "weather_responses": (["status_code", "body"], ["city", "obs_date"]),
    "passengers": (["unique_carrier", "passengers"], ["origin"]),
    "fuel_consumption": (["unique_carrier", "total_gallons"], []),
    "embeddings": (["embedding", "label"], []),
    "flight_csv_lines": ([], []),
}


def make_flight(id: int, **overrides) -> dict:
    """Build a complete, on-time flight row from AAA to BBB, with optional overrides."""
    return {"id": id, **_DEFAULT_FLIGHT, **overrides}


def planned(fl_date: str = "2020-01-01 00:00:00", **overrides) -> dict:
    """Build a flight schedule row from the same defaults as ``make_flight``."""
    return {**_DEFAULT_FLIGHT, "fl_date": fl_date, **overrides}


def make_weather_event(start: str, end: str | None, **overrides) -> dict:
    """Build a light rain event at AAA in the UTC time zone, with optional overrides."""
    return {
        "iata_code": "AAA",
        "start_time_utc": datetime.fromisoformat(start),
        "end_time_utc": end and datetime.fromisoformat(end),
        "time_zone": "UTC",
        "event_type": "Rain",
        "severity": "Light",
        **overrides,
    }


def make_weather_response(
    response_id: int, conditions: str, hour: int = 0, **overrides
) -> dict:
    """Build a successful weather API response for Aville, with optional overrides."""
    return {
        "response_id": response_id,
        "city": "Aville, AA",
        "obs_date": date(2019, 6, 1),
        "fetched_at": datetime(2020, 1, 1, hour),
        "status_code": 200,
        "body": f'{{"days": [{{"conditions": "{conditions}"}}]}}',
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's declared schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Copy a dataset in random row order, adding nulls, duplicates, key skew and corrupt CSV files."""
    rng = random.Random(7)
    tables = {}
    for name, (nullable_columns, hot_key_columns) in _DIRTY_DATA_SPECS.items():
        # Duplicates must stay identical, so deduplicate before mutating and add new ones below.
        rows = list({repr(row): row for row in read_rows(data_dir, name)}.values())
        hot_key = {column: rows[0][column] for column in hot_key_columns}
        for row in rows:
            row.update(hot_key if rng.random() < 1 / 3 else {})
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.02}
            )
        if name not in ("flights", "embeddings"):
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        tables[name] = rows

    lines = tables["flight_csv_lines"]
    missing_header_file, missing_line_file, *_ = sorted(
        {line["file_name"] for line in lines}
    )
    dropped_lines = {(missing_header_file, 1), (missing_line_file, 3)}
    tables["flight_csv_lines"] = [
        r for r in lines if (r["file_name"], r["line_no"]) not in dropped_lines
    ]
    return write_tables(output_dir, **tables)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write small random tables, sampling from a few edge-case values so that ties are common."""
    rng = random.Random(seed)

    def sample_rows(n: int, base: dict, **choices: list) -> list[dict]:
        return [base | {k: rng.choice(v) for k, v in choices.items()} for _ in range(n)]

    airports = ["AAA", "aaa", "BBB", "Ñ1"]
    carriers = ["ZZ", "zz", "10", "9"]
    cities = [
        "Aa/Bb, XY",
        "Aa, XY",
        "Élan, xy, Z",
        "No State",
        ' "Q", R',
        "😀, 😀！",
        "！, ！😀",
    ]
    days = [date(2019, 3, 10), date(2019, 3, 11), date(2019, 11, 3)]
    hhmm_times = [0, 130, 230, 2400]
    timestamps = [
        datetime(d.year, d.month, d.day, hour, 30) for d in days for hour in (5, 6, 7)
    ]
    schedule = {
        **dict.fromkeys(["origin", "dest"], airports),
        **dict.fromkeys(["origin_city_name", "dest_city_name"], cities),
        **dict.fromkeys(["origin_airport_id", "dest_airport_id"], [-1, 9, 10, 100]),
        **dict.fromkeys(["crs_dep_time", "crs_arr_time"], hhmm_times),
        "op_unique_carrier": carriers,
        "tail_num": [None, "", *(f"Z{n}" for n in range(20))],
        "mkt_carrier_fl_num": [None, 1, 2],
        "crs_elapsed_time": [None, -5940, 0, 180, 360, 720, 721, 5941],
    }
    delays = [None, -7, -1, 0, 1, 2, 30, 900]
    actuals = {"arr_delay": delays, "dep_delay": delays, "air_time": [0, 50, 99]}
    flights = sample_rows(
        90,
        _DEFAULT_FLIGHT,
        fl_date=days,
        wheels_off=[50, 650, 750, 2351],
        **schedule,
        **actuals,
    )
    observations = sample_rows(
        30,
        {},
        city=cities,
        obs_date=days,
        conditions=[None, "", "Clear", "Rain", "Fog"],
    )
    bodies = [
        make_weather_response(0, text)["body"]
        for text in ("Rain", "", ' a,\\"b\\n', "\\u00e9")
    ]
    responses = sample_rows(
        40, {}, city=cities, obs_date=days, fetched_at=timestamps[:2], body=bodies
    )
    report_period = {"report_year": 2019, "report_month": 1}
    amounts = [None, 0, 5]
    return write_tables(
        output_dir,
        flights=[row | {"id": 3 * i} for i, row in enumerate(flights)],
        flight_schedule=sample_rows(
            30,
            _DEFAULT_FLIGHT,
            fl_date=["2019-03-10", "2019-11-03 12:00:00"],
            **schedule,
        ),
        weather_events=sample_rows(
            30,
            {},
            iata_code=[None, *airports],
            start_time_utc=timestamps,
            end_time_utc=[None, *timestamps],
            time_zone=[None, "US/Eastern", "US/Central"],
            event_type=[None, "", "RAIN", "Fog", "Fog\n", "Dust"],
            severity=[None, "", "UNK", "Moderate", "Other", "other"],
        ),
        daily_weather=2
        * list({(row["city"], row["obs_date"]): row for row in observations}.values()),
        weather_responses=2
        * [make_weather_response(id, "", **row) for id, row in enumerate(responses)],
        passengers=sample_rows(
            6,
            report_period,
            unique_carrier=carriers,
            origin=airports,
            dest=airports,
            passengers=amounts,
        ),
        fuel_consumption=sample_rows(
            6, report_period, unique_carrier=[None, *carriers], total_gallons=amounts
        ),
    )
