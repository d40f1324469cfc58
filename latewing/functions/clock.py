"""Expressions for dates, durations and HHMM times, where 5 is 00:05 and 2400 is the next midnight.

Timestamps are timezone-naive, so results never depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), prefix.try_cast("date"))


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour (0 to 24) from an HHMM time."""
    return F.call_function("div", hhmm.cast("int"), F.lit(100)).cast("int")


def clock_minutes(hhmm: Column) -> Column:
    """Convert an HHMM time to minutes since midnight (0 to 1440).

    HHMM encodes each hour as 100 rather than 60, so 40 is subtracted per hour.
    """
    return hhmm - 40 * clock_hour(hhmm)


def nearest_hour(hhmm: Column) -> Column:
    """Round HHMM / 100 to an integer, half to even. The threshold is minute 50, not minute 30."""
    return F.rint(hhmm / 100).cast("int")


def decimal_hours(hhmm: Column) -> Column:
    """Convert an HHMM time to decimal hours since midnight, e.g. 1330 to 13.5."""
    return F.floor(hhmm / 100) + F.pmod(hhmm, F.lit(100)) / 60


def scheduled_minutes(roll_overnight: bool = False) -> dict[str, Column]:
    """Return the scheduled ``origin`` and ``dest`` times as local minute offsets from ``fl_date``.

    By default both fall on that date, because a westbound flight can legitimately arrive at an
    earlier local time than it departed. With ``roll_overnight``, the arrival is shifted to the day
    that puts it closest to the departure time plus the scheduled duration.
    """
    departure = clock_minutes(F.col("crs_dep_time"))
    arrival = clock_minutes(F.col("crs_arr_time"))
    if roll_overnight:
        expected = departure + F.greatest("crs_elapsed_time", F.lit(0.0))
        arrival += MINUTES_PER_DAY * F.rint(
            (expected - arrival) / MINUTES_PER_DAY
        ).cast("int")
    return {"origin": departure, "dest": arrival}


def scheduled_times(roll_overnight: bool = False) -> dict[str, Column]:
    """Return ``scheduled_minutes`` as local timestamps."""
    midnight = F.col("fl_date").cast("timestamp_ntz")
    return {
        side: F.timestamp_add("MINUTE", minutes, midnight)
        for side, minutes in scheduled_minutes(roll_overnight).items()
    }


def scheduled_epoch_minutes(roll_overnight: bool = False) -> dict[str, Column]:
    """Return ``scheduled_minutes`` as epoch minutes, which are much cheaper than timestamps."""
    midnight = F.unix_date("fl_date").cast("bigint") * MINUTES_PER_DAY
    return {
        side: midnight + minutes
        for side, minutes in scheduled_minutes(roll_overnight).items()
    }


def epoch_minutes(timestamp: Column) -> Column:
    """Return fractional minutes since the Unix epoch, without time zone conversion."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
    return seconds.cast("double") / 60


def epoch_day(minutes: Column) -> Column:
    """Convert ``epoch_minutes`` to whole days since the Unix epoch, rounding down."""
    return F.floor(minutes / MINUTES_PER_DAY)


def utc_to_local(utc_timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_timestamp)


@dataclass(frozen=True)
class HaulScheme:
    """Flight duration bins, with edges in scheduled hours and one label per bin."""

    edges: tuple[float, ...]
    labels: tuple[int, ...] | tuple[str, ...]
    right_closed: bool = True


_HAUL_NAMES = ("Short", "Medium", "Long")

HAUL_SCHEMES = {
    # Numeric labels for model input, covering nearly all durations.
    "numbered": HaulScheme((-99, 3, 6, 99), (1, 2, 3)),
    # String labels for all durations. Bins are left-closed, so exactly three hours is Medium.
    "named": HaulScheme(
        (float("-inf"), 3, 6, float("inf")), _HAUL_NAMES, right_closed=False
    ),
    # String labels for plausible durations only: (0, 12] hours.
    "plausible": HaulScheme((0, 3, 6, 12), _HAUL_NAMES),
}


def haul_class(
    minutes: Column, scheme: HaulScheme = HAUL_SCHEMES["numbered"]
) -> Column:
    """Bin a scheduled duration into a haul class, returning null outside the scheme's range."""
    haul = F.lit(None)
    for (lower, upper), label in zip(
        pairwise(scheme.edges), scheme.labels, strict=True
    ):
        if scheme.right_closed:
            in_bin = (minutes > 60 * lower) & (minutes <= 60 * upper)
        else:
            in_bin = (minutes >= 60 * lower) & (minutes < 60 * upper)
        haul = F.when(in_bin, label).otherwise(haul)
    return haul
