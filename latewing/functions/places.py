"""Expressions for ``City, ST`` location names and airport codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_of(city: Column) -> Column:
    """Extract the two-character state code after the first comma and space, or null if absent."""
    return F.nullif(F.regexp_extract(city, r"(?s), (..)", 1), F.lit(""))


def primary_city(city: Column) -> Column:
    """Keep the first city of a multi-city airport, e.g. ``Aa/Bb, XY`` becomes ``Aa, XY``."""
    cities = F.substring_index(city, ", ", 1)
    return F.concat(
        F.substring_index(cities, "/", 1), F.substr(city, F.length(cities) + 1)
    )


def city_pair(origin: Column, dest: Column) -> Column:
    """Format a city pair as ``<origin> to <dest>``."""
    return F.concat(origin, F.lit(" to "), dest)


def station_code(airport: Column) -> Column:
    """Return the weather station code for a mainland US airport."""
    return F.concat(F.lit("K"), airport)
