"""Daily weather by city: find missing dates, parse API responses and join weather to flights."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.places import primary_city
from latewing.functions.weather import response_conditions, weather_class
from latewing.operators.lookup import HotKeys, join_lookup
from latewing.operators.ranking import with_rank
from latewing.operators.reshape import explode_endpoints, break_codegen_stage
from latewing.sources.staging import StagedTable, stage

CITY_DAY_KEY = ("city", "obs_date")
DAILY_WEATHER_COLUMNS = (
    "conditions_origin",
    "conditions_dest",
    "weather_origin",
    "weather_dest",
)
UNKNOWN = "Unknown"

# Lookup tables up to this size are joined unpacked, with one row per city-day.
UNPACKED_MAX_BYTES = 32 * 1024**2

# Each day of a period maps to one bit of a 64-bit mask.
_DAYS_PER_PERIOD = 64

_SIDES = ("origin", "dest")


class DailyWeatherLookup(StagedTable):
    """A weather lookup table keyed by city and date.

    Large tables are dictionary-encoded and packed before the join. This takes a fraction of the
    space, so they can still be broadcast, which avoids shuffling the flights.
    """

    @property
    def is_long(self) -> bool:
        """Whether the table exceeds the size threshold for packing."""
        return self.n_bytes > UNPACKED_MAX_BYTES

    @cached_property
    def kinds(self) -> StagedTable:
        """The distinct conditions and their weather class, each with a unique ``kind`` ID."""
        distinct_conditions = self.rows.select("conditions", "weather").distinct()
        return stage(
            distinct_conditions.withColumn("kind", F.monotonically_increasing_id())
        )

    @cached_property
    def periods(self) -> StagedTable:
        """One row per city and ``period``, with a bitmask of stored ``days`` and their ``kinds``."""
        period, day_offset = _period_and_day(F.col("obs_date"))
        valid_rows = self.rows.dropna(subset=list(CITY_DAY_KEY))
        encoded = join_lookup(
            valid_rows, self.kinds, ["conditions"], ["kind"]
        ).withColumn("day", day_offset)
        return stage(
            encoded.groupBy("city", period.alias("period")).agg(
                F.expr("bit_or(shiftleft(1L, day))").alias("days"),
                F.sort_array(F.collect_list(F.struct("day", "kind")))["kind"].alias(
                    "kinds"
                ),
            )
        )

    def key(self, city: Column, date: Column) -> dict[str, Column]:
        """Return the join key for a city and date."""
        date_key = (
            {"period": _period_and_day(date)[0]} if self.is_long else {"obs_date": date}
        )
        return {"city": city, **date_key}


def find_missing_city_days(
    flights: DataFrame, daily: DataFrame, n_batches: int
) -> DataFrame:
    """Return the flights' city-days that have no known conditions, split evenly into batches."""
    required = (
        explode_endpoints(flights)
        .groupBy(*CITY_DAY_KEY)
        .agg(F.count("*").alias("n_endpoints"))
    )
    existing = (
        daily.filter(F.col("conditions").isNotNull()).select(*CITY_DAY_KEY).distinct()
    )
    missing = required.join(existing, list(CITY_DAY_KEY), "left_anti")
    return with_rank(missing, CITY_DAY_KEY, "position").select(
        *CITY_DAY_KEY,
        primary_city(F.col("city")).alias("place"),
        "n_endpoints",
        ((F.col("position") - 1) % n_batches).cast("int").alias("batch"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's status and body into ``conditions``, or null if it is invalid."""
    conditions = response_conditions(F.col("status_code"), F.col("body"))
    return responses.select(
        *CITY_DAY_KEY, "response_id", "fetched_at", conditions.alias("conditions")
    )


def latest_conditions_agg() -> Column:
    """Return an aggregate for the latest non-null conditions in ``parse_responses`` output.

    Ties are broken by the highest response ID.
    """
    recency = F.when(
        F.col("conditions").isNotNull(), F.struct("fetched_at", "response_id")
    )
    return F.max_by("conditions", recency)


def get_latest_conditions(responses: DataFrame) -> DataFrame:
    """Return the latest conditions per requested city-day. Failures never override a success."""
    return (
        parse_responses(responses)
        .groupBy(*CITY_DAY_KEY)
        .agg(latest_conditions_agg().alias("conditions"))
    )


def get_weather_upserts(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the new or changed rows to upsert into ``stored``, which has one row per city-day."""
    fetched = get_latest_conditions(responses).filter(F.col("conditions").isNotNull())
    existing = stored.select(
        *CITY_DAY_KEY, F.col("conditions").alias("old"), F.lit(True).alias("stored")
    )
    outcome = F.when(F.col("stored"), "updated").otherwise("inserted")
    return (
        fetched.join(existing, list(CITY_DAY_KEY), "left")
        .filter("conditions IS DISTINCT FROM old")
        .select(*CITY_DAY_KEY, "conditions", outcome.alias("outcome"))
    )


def weather_calendar(daily: DataFrame) -> DailyWeatherLookup:
    """Build a lookup table of conditions and weather class, deduplicated by city and date."""
    staged = stage(
        daily.dropDuplicates(list(CITY_DAY_KEY)).withColumns(
            {"weather": weather_class(F.col("conditions")), "found": F.lit(True)}
        )
    )
    return DailyWeatherLookup(staged.rows, staged.n_rows, staged.n_bytes)


def with_daily_weather(flights: DataFrame, lookup: DailyWeatherLookup) -> DataFrame:
    """Add origin and destination conditions and class. All are Unknown unless both sides match."""
    weather_columns = {
        name: F.coalesce(F.when(_found_at_both_ends(), F.col(name)), F.lit(UNKNOWN))
        for name in DAILY_WEATHER_COLUMNS
    }
    return (
        _look_up(flights, lookup)
        .withColumns(weather_columns)
        .drop("found_origin", "found_dest")
    )


def inner_join_daily_weather(
    flights: DataFrame, lookup: DailyWeatherLookup
) -> DataFrame:
    """Inner join flights to origin and destination weather. Conditions and class may be null."""
    matched = _look_up(flights, lookup).filter(_found_at_both_ends())
    return matched.drop("found_origin", "found_dest")


def _look_up(flights: DataFrame, lookup: DailyWeatherLookup) -> DataFrame:
    join_keys = {
        side: lookup.key(F.col(f"{side}_city_name"), F.col("fl_date"))
        for side in _SIDES
    }
    enriched = flights
    hot_keys = HotKeys(flights, join_keys.values())
    if not lookup.is_long:
        for side in _SIDES:
            column_map = {
                f"{name}_{side}": name for name in ("conditions", "weather", "found")
            }
            enriched = join_lookup(
                enriched, lookup, join_keys[side], column_map, hot=hot_keys
            )
        return enriched

    _, day_offset = _period_and_day(F.col("fl_date"))
    day_rank = F.bit_count(
        F.call_function("shiftleft", F.col("_days"), _DAYS_PER_PERIOD - 1 - day_offset)
    )
    # Null means the day is not stored. A stored day without conditions gets -1, matching no kind.
    kind = F.when(
        F.getbit("_days", day_offset) == 1,
        F.coalesce(F.get("_kinds", day_rank - 1), F.lit(-1)),
    )
    for side in _SIDES:
        column_map = {"_days": "days", "_kinds": "kinds"}
        joined = join_lookup(
            enriched, lookup.periods, join_keys[side], column_map, hot=hot_keys
        )
        enriched = joined.withColumn(f"_kind_{side}", kind).drop(*column_map)
    enriched = break_codegen_stage(enriched)
    for side in _SIDES:
        kind_id = F.col(f"_kind_{side}")
        column_map = {f"{name}_{side}": name for name in ("conditions", "weather")}
        joined = join_lookup(enriched, lookup.kinds, {"kind": kind_id}, column_map)
        enriched = joined.withColumn(f"found_{side}", kind_id.isNotNull()).drop(
            f"_kind_{side}"
        )
    return enriched


def _period_and_day(date: Column) -> tuple[Column, Column]:
    epoch_day = F.unix_date(date)
    return F.floor(epoch_day / _DAYS_PER_PERIOD), F.pmod(
        epoch_day, F.lit(_DAYS_PER_PERIOD)
    )


def _found_at_both_ends() -> Column:
    return F.col("found_origin") & F.col("found_dest")
