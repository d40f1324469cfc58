"""Weather features.

Weather data is a runtime input rather than fitted state: a saved model receives the current weather
at inference time.
"""

from __future__ import annotations

import threading
from abc import abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from latewing.features.base import FeatureTransformer
from latewing.operators.daily_weather import weather_calendar, with_daily_weather
from latewing.operators.event_weather import (
    clip_events_to_flight_range,
    weather_timeline,
    with_event_weather,
)
from latewing.sources.staging import StagedTable
from latewing.sources.tables import has_table, read_table


class Weather:
    """Holds the weather tables, and lazily builds and caches a lookup table for each."""

    def __init__(self, events: DataFrame | None = None, daily: DataFrame | None = None):
        self._tables = {"weather_events": events, "daily_weather": daily}
        self._prepared: dict[str, StagedTable] = {}
        self._locks = {name: threading.Lock() for name in self._tables}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Weather:
        """Read the event and daily weather tables from ``data_dir``, skipping missing ones."""
        events, daily = (
            (
                read_table(spark, data_dir, name)
                if has_table(spark, data_dir, name)
                else None
            )
            for name in ("weather_events", "daily_weather")
        )
        return cls(events, daily)

    def around(self, flights: DataFrame) -> Weather:
        """Restrict events to the flights' date range to avoid building the full timeline."""
        events = self._tables["weather_events"]
        if events is None:
            return self
        clipped = Weather(
            clip_events_to_flight_range(events, flights), self._tables["daily_weather"]
        )
        clipped._prepared.update(self._prepared)
        return clipped

    def timeline(self) -> StagedTable:
        """Return the lookup table of weather intervals per airport."""
        return self._prepare("weather_events", weather_timeline)

    def calendar(self) -> StagedTable:
        """Return the lookup table of weather per city and day."""
        return self._prepare("daily_weather", weather_calendar)

    def _prepare(
        self, name: str, build_fn: Callable[[DataFrame], StagedTable]
    ) -> StagedTable:
        if self._tables[name] is None:
            raise ValueError(f"These features need the {name} table.")
        with self._locks[name]:
            if name not in self._prepared:
                self._prepared[name] = build_fn(self._tables[name])
            return self._prepared[name]


@dataclass
class WeatherTransformer(FeatureTransformer):
    """Base class for transformers that use ``weather``, which is not saved with the model."""

    weather: Weather = field(default_factory=Weather, compare=False, repr=False)

    @abstractmethod
    def lookup(self) -> StagedTable:
        """Return the lookup table to join, building it on the first call."""


@dataclass
class EventWeather(WeatherTransformer):
    """Adds seven event flags and a severity level for both origin and destination."""

    roll_overnight: bool = False

    def lookup(self) -> StagedTable:
        return self.weather.timeline()

    def _transform(self, flights: DataFrame) -> DataFrame:
        return with_event_weather(flights, self.lookup(), self.roll_overnight)


@dataclass
class DailyWeather(WeatherTransformer):
    """Adds the daily conditions and weather class for both origin and destination."""

    def lookup(self) -> StagedTable:
        return self.weather.calendar()

    def _transform(self, flights: DataFrame) -> DataFrame:
        return with_daily_weather(flights, self.lookup())


def bind_weather(stages: Iterable, weather: Weather | None) -> list:
    """Return the stages with ``weather``, if provided, bound to each ``WeatherTransformer``."""
    return [
        (
            replace(stage, weather=weather)
            if weather and isinstance(stage, WeatherTransformer)
            else stage
        )
        for stage in stages
    ]
