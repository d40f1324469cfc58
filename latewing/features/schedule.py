"""Features derived from a flight's schedule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.features.base import FeatureTransformer
from latewing.functions import clock
from latewing.functions.places import city_pair

CLOCK_COLUMNS = ("crs_dep_time", "crs_arr_time")
HOUR_COLUMNS = tuple(f"{name}_hours" for name in CLOCK_COLUMNS)
NUMERIC_SCHEDULE_COLUMNS = (*CLOCK_COLUMNS, "crs_elapsed_time", "distance")
CALENDAR_COLUMNS = ("month", "day", "hour", "haul")
CITY_PAIR = "origin_dest_city_name"


@dataclass
class ScheduledTimestamps(FeatureTransformer):
    """Adds the local timestamps ``fl_date_crs_dep_time`` and ``fl_date_crs_arr_time``."""

    roll_overnight: bool = False

    def _transform(self, flights: DataFrame) -> DataFrame:
        scheduled = clock.scheduled_times(self.roll_overnight)
        return flights.withColumns(
            {
                "fl_date_crs_dep_time": scheduled["origin"],
                "fl_date_crs_arr_time": scheduled["dest"],
            }
        )


@dataclass
class Calendar(FeatureTransformer):
    """Adds ``month``, ``day`` of the month, departure ``hour`` and ``haul`` class."""

    haul_scheme: str = "numbered"

    def _transform(self, flights: DataFrame) -> DataFrame:
        scheme = clock.HAUL_SCHEMES[self.haul_scheme]
        return flights.withColumns(
            {
                "month": F.month("fl_date"),
                "day": F.dayofmonth("fl_date"),
                "hour": clock.clock_hour(F.col("crs_dep_time")),
                "haul": clock.haul_class(F.col("crs_elapsed_time"), scheme),
            }
        )


@dataclass
class DecimalHours(FeatureTransformer):
    """Adds the scheduled departure and arrival times as decimal hours since midnight."""

    def _transform(self, flights: DataFrame) -> DataFrame:
        hours = [clock.decimal_hours(F.col(name)) for name in CLOCK_COLUMNS]
        return flights.withColumns(dict(zip(HOUR_COLUMNS, hours, strict=True)))


@dataclass
class CityPair(FeatureTransformer):
    """Adds a categorical column combining the origin and destination cities."""

    def _transform(self, flights: DataFrame) -> DataFrame:
        pair = city_pair(F.col("origin_city_name"), F.col("dest_city_name"))
        return flights.withColumn(CITY_PAIR, pair)


@dataclass
class DerivedColumn(FeatureTransformer):
    """Adds a column defined by a Spark SQL expression."""

    name: str
    expression: str

    def _transform(self, flights: DataFrame) -> DataFrame:
        return flights.withColumn(self.name, F.expr(self.expression))
