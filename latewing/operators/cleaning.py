"""Row filters and column selection that prepare flight data for model training."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from latewing.functions.sql_text import quoted
from latewing.sources.schemas import LABEL, SCHEDULE_COLUMNS

# Outcome columns that must be non-null, along with the tail number, for a flight to be complete.
REQUIRED_OUTCOMES = (
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "actual_elapsed_time",
    "air_time",
)
REQUIRED_COLUMNS = ("tail_num", *REQUIRED_OUTCOMES)

# Columns that are null for most flights.
SPARSE_COLUMNS = (
    "cancellation_code",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "first_dep_time",
    "total_add_gtime",
    "longest_add_gtime",
    "no_name",
)

# Numeric columns that are identifiers rather than measurements.
IDENTIFIERS = (
    "id",
    "mkt_carrier_fl_num",
    "op_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
)


def is_complete() -> Column:
    """Return a predicate for flights with a tail number and all required outcomes."""
    # Unlike dropna, individual null checks are pushed down to the file scan.
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def complete_flights(flights: DataFrame) -> DataFrame:
    """Filter out flights with nulls in required columns, and drop the sparse columns."""
    return flights.filter(is_complete()).drop(*SPARSE_COLUMNS)


def is_late() -> Column:
    """Return a predicate for flights that arrived after their scheduled time."""
    return F.col(LABEL) > 0


def filter_late_flights(flights: DataFrame) -> DataFrame:
    """Return the complete flights that arrived late."""
    return complete_flights(flights).filter(is_late())


def select_pre_departure_columns(flights: DataFrame) -> DataFrame:
    """Select only the schedule columns, plus the ID and label if present, to prevent leakage."""
    passthrough_columns = [name for name in ("id", LABEL) if name in flights.columns]
    return keep_columns(flights, [*passthrough_columns, *SCHEDULE_COLUMNS])


def get_numeric_features(frame: DataFrame) -> list[str]:
    """Return the numeric column names, excluding identifiers and the label."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (LABEL, *IDENTIFIERS)
    ]


def keep_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return frame.selectExpr(*map(quoted, _get_existing_columns(frame, columns)))


def drop_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise ValueError for unknown names."""
    return frame.drop(*_get_existing_columns(frame, columns))


def _get_existing_columns(frame: DataFrame, columns: Iterable[str]) -> list[str]:
    names = list(columns)
    if unknown := sorted(set(names) - set(frame.columns)):
        raise ValueError(f"Unknown columns: {', '.join(unknown)}")
    return names
