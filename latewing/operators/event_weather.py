"""Look up the weather events active at a flight's airports at scheduled departure and arrival.

Joining flights to events directly would pair every flight with every event at its airport and
require a second shuffle to aggregate the matches. Instead, events are first flattened into a
timeline of non-overlapping intervals (spells). A flight matches at most one spell, so the join
neither duplicates nor regroups flights, needs no flight id, and also works on a stream.

A large timeline is packed into one row per airport and week before the join. That takes a fraction
of the space, so it can still be broadcast and the flights are not shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.clock import (
    MINUTES_PER_DAY,
    epoch_day,
    epoch_minutes,
    scheduled_epoch_minutes,
    utc_to_local,
)
from latewing.functions.weather import (
    EVENT_TYPES,
    SEVERITY_LEVELS,
    event_flag,
    severity_level,
)
from latewing.operators.lookup import HotKeys, RangeCondition, join_lookup
from latewing.operators.reshape import break_codegen_stage, explode_rows
from latewing.sources.staging import StagedTable, stage

WEATHER_VALUES = (*EVENT_TYPES, "severity")
SIDE_SUFFIXES = {"origin": "o", "dest": "d"}
EVENT_WEATHER_COLUMNS = tuple(
    f"{value}_{suffix}" for suffix in SIDE_SUFFIXES.values() for value in WEATHER_VALUES
)

# Exceeds the largest combined offset from time of day, an overnight arrival and a time zone.
_PADDING_DAYS = 4

# A timeline up to this size is joined unpacked, with one row per spell.
UNPACKED_MAX_BYTES = 32 * 1024**2

_MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Bit fields of a packed spell, least significant first. Minutes are relative to the week's start.
_PACKED_FIELDS = ("weather", "stop", "start", "calm_since")
_FIELD_BITS = 16


class WeatherTimeline(StagedTable):
    """Non-overlapping weather spells for each airport, split at midnight."""

    @property
    def is_long(self) -> bool:
        """Whether the timeline exceeds the size threshold for packing."""
        return self.n_bytes > UNPACKED_MAX_BYTES

    @cached_property
    def weeks(self) -> StagedTable:
        """One row per airport and ``week``, with each of its ``spells`` bit-packed into a long.

        Each spell also covers the event-free gap before it, and an empty sentinel spell ends the
        week, so every minute of the week matches exactly one spell.
        """
        week = _week_index(F.col("start"))
        week_length = F.lit(_MINUTES_PER_WEEK)
        start, stop = (F.col(bound) - week * week_length for bound in ("start", "stop"))
        spells = F.collect_list(
            _spell(start=start, stop=stop, weather=F.col("weather"))
        )
        ordered = F.array_append(
            F.sort_array(spells), _spell(start=week_length, stop=week_length)
        )

        def add_gap_start(spell: Column, index: Column) -> Column:
            previous = F.coalesce(F.get("spells", index - 1), F.lit(0))
            return spell + _spell(calm_since=_unpack_field(previous, "stop"))

        weeks = self.rows.groupBy("iata_code", week.alias("week")).agg(
            ordered.alias("spells")
        )
        return stage(weeks.withColumn("spells", F.transform("spells", add_gap_start)))

    def key(self, airport: Column, minute: Column) -> dict[str, Column]:
        """Return the join key for looking up an airport's weather at a given minute."""
        period = (
            {"week": _week_index(minute)}
            if self.is_long
            else {"day": epoch_day(minute)}
        )
        return {"iata_code": airport, **period}


def prepare_events(events: DataFrame) -> DataFrame:
    """Add each event's local start and end times, a 0/1 flag per type, and its severity level."""
    time_zone = F.col("time_zone")
    return events.select(
        "iata_code",
        "time_zone",
        "start_time_utc",
        "end_time_utc",
        utc_to_local(F.col("start_time_utc"), time_zone).alias("start_time_local"),
        utc_to_local(F.col("end_time_utc"), time_zone).alias("end_time_local"),
        *(event_flag(F.col("event_type"), name).alias(name) for name in EVENT_TYPES),
        severity_level(F.col("severity")).alias("severity"),
    )


def clip_events_to_flight_range(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Keep the events that overlap the flights' padded date range, and clip them to it.

    This bounds the cost of an event whose end time is a placeholder in the far future.
    """
    elapsed_days = (F.greatest("crs_elapsed_time", F.lit(0.0)) / MINUTES_PER_DAY).cast(
        "int"
    )
    min_date = F.date_sub(F.min("fl_date"), _PADDING_DAYS)
    max_date = F.date_add(F.max(F.date_add("fl_date", elapsed_days)), _PADDING_DAYS)
    day_bounds = flights.agg(F.unix_date(min_date), F.unix_date(max_date)).first()
    lower, upper = (
        F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz") for day in day_bounds
    )
    in_range = events.filter(
        (F.col("end_time_utc") >= lower) & (F.col("start_time_utc") <= upper)
    )
    start = F.greatest("start_time_utc", lower)
    end = F.least("end_time_utc", upper)
    return in_range.withColumns({"start_time_utc": start, "end_time_utc": end})


def _explode_events_by_day(events: DataFrame) -> DataFrame:
    """Return one row per event and local ``day``, with the whole minutes [start, stop) it covers.

    Days and minutes are counted from the Unix epoch. An event's start and end are both inclusive.
    Events missing an airport, start, end or time zone are dropped, as are events that end before
    they start in local time.
    """
    first = F.col("first")
    last = F.col("last")
    midnight = F.col("day") * MINUTES_PER_DAY
    days = F.when(first <= last, F.sequence(epoch_day(first), epoch_day(last)))
    return (
        prepare_events(events.filter(F.col("iata_code").isNotNull()))
        .select(
            "iata_code",
            F.ceil(epoch_minutes(F.col("start_time_local"))).alias("first"),
            F.floor(epoch_minutes(F.col("end_time_local"))).alias("last"),
            *WEATHER_VALUES,
        )
        .withColumn("day", F.explode(days))
        .select(
            "iata_code",
            "day",
            F.greatest(first, midnight).alias("start"),
            F.least(last + 1, midnight + MINUTES_PER_DAY).alias("stop"),
            *EVENT_TYPES,
            F.zeroifnull("severity").alias("severity"),
        )
    )


def weather_timeline(events: DataFrame) -> WeatherTimeline:
    """Flatten events into spells [start, stop) of constant ``weather``, by airport and day.

    Uses a sweep line: an event adds 1 to its type and severity counters at its start and subtracts
    1 at its stop. Deltas are summed per minute before the shuffle, so each airport and day has at
    most 1,441 rows in the running sum, regardless of event count. Decode with ``unpack_weather``.
    """
    flags = [
        "1",
        *EVENT_TYPES,
        *(f"int(severity >= {level})" for level in SEVERITY_LEVELS),
    ]
    delta_columns = [f"change_{bit}" for bit in range(len(flags))]
    deltas = (
        _explode_events_by_day(events)
        .select(
            "*",
            explode_rows(
                ["minute", "step"], [(F.col("start"), 1), (F.col("stop"), -1)]
            ),
        )
        .groupBy("iata_code", "day", "minute")
        .agg(*(F.expr(f"sum(step * {flag})") for flag in flags))
        .toDF("iata_code", "day", "start", *delta_columns)
    )

    window = Window.partitionBy("iata_code", "day").orderBy("start")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    n_active = {column: F.sum(column).over(running_window) for column in delta_columns}
    after = _pack_weather([n > 0 for n in n_active.values()])
    before = _pack_weather([n > F.col(column) for column, n in n_active.items()])
    spells = stage(
        deltas.select(
            "iata_code", "day", "start", after.alias("weather"), before.alias("before")
        )
        .filter("weather != before")
        .select(
            "iata_code",
            "day",
            "start",
            F.lead("start").over(window).alias("stop"),
            "weather",
        )
        .filter("weather != 0")
    )
    return WeatherTimeline(spells.rows, spells.n_rows, spells.n_bytes)


def _pack_weather(flags: list[Column]) -> Column:
    """Pack the any-event, event type and severity flags into a bitmask to keep the table narrow."""
    return sum(F.shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(flags))


def unpack_weather(weather: str) -> dict[str, Column]:
    """Decode a weather bitmask column into one expression for each of ``WEATHER_VALUES``."""
    exprs = [
        f"int(getbit({weather}, {bit}))" for bit, _ in enumerate(EVENT_TYPES, start=1)
    ]
    exprs.append(f"bit_count(shiftright({weather}, {1 + len(EVENT_TYPES)}))")
    return dict(zip(WEATHER_VALUES, map(F.expr, exprs), strict=True))


def with_event_weather(
    flights: DataFrame, timeline: WeatherTimeline, roll_overnight: bool = False
) -> DataFrame:
    """Add type flags and maximum severity at origin and destination; 0 if no event is active."""
    minutes = scheduled_epoch_minutes(roll_overnight)
    hot = HotKeys(
        flights, [timeline.key(F.col(side), minute) for side, minute in minutes.items()]
    )
    enriched, columns = flights, {}
    for side, minute in minutes.items():
        packed_col = f"_weather_{side}"
        enriched = _look_up(enriched, timeline, F.col(side), minute, packed_col, hot)
        columns |= {
            f"{n}_{SIDE_SUFFIXES[side]}": v
            for n, v in unpack_weather(packed_col).items()
        }
    return (
        break_codegen_stage(enriched)
        .withColumns(columns)
        .drop("_weather_origin", "_weather_dest")
    )


def inner_join_event_weather(df: DataFrame, timeline: WeatherTimeline) -> DataFrame:
    """Keep rows with an active event at their ``airport`` and ``minute``; add ``WEATHER_VALUES``."""
    joined = _look_up(df, timeline, F.col("airport"), F.col("minute"), "_weather")
    return (
        joined.filter("_weather != 0")
        .withColumns(unpack_weather("_weather"))
        .drop("_weather")
    )


def _look_up(
    facts: DataFrame,
    timeline: WeatherTimeline,
    airport: Column,
    minute: Column,
    output: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    keys = timeline.key(airport, minute)
    if not timeline.is_long:
        in_range = RangeCondition(minute, "start", "stop")
        return join_lookup(
            facts, timeline, keys, {output: "weather"}, {output: 0}, in_range, hot
        )

    spell = F.col("_spell")
    minute_of_week = F.col("_minute")
    weather, stop, start, gap_start = (
        _unpack_field(spell, name) for name in _PACKED_FIELDS
    )
    # Spark compiles an explode and its filter into one loop, but would interpret an array filter.
    return (
        join_lookup(facts, timeline.weeks, keys, {"_spells": "spells"}, hot=hot)
        # Compute the minute here so it is evaluated per fact row, not per spell, and not shuffled.
        .withColumn("_minute", F.pmod(minute, F.lit(_MINUTES_PER_WEEK)))
        .withColumn("_spell", F.explode_outer("_spells"))
        .filter(
            spell.isNull() | ((gap_start <= minute_of_week) & (minute_of_week < stop))
        )
        .withColumn(
            output, F.when(start <= minute_of_week, weather.cast("int")).otherwise(0)
        )
        .drop("_spells", "_spell", "_minute")
    )


def _week_index(minute: Column) -> Column:
    return F.floor(minute / _MINUTES_PER_WEEK)


def _spell(**fields: Column) -> Column:
    return sum(
        F.shiftleft(value.cast("long"), _bit_offset(name))
        for name, value in fields.items()
    )


def _unpack_field(spell: Column, name: str) -> Column:
    return F.shiftright(spell, _bit_offset(name)).bitwiseAND(2**_FIELD_BITS - 1)


def _bit_offset(field: str) -> int:
    return _PACKED_FIELDS.index(field) * _FIELD_BITS
