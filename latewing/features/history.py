"""Target and count encodings computed from historical flights.

Fitted statistics are stored as tables because the cardinality of airports, routes and aircraft
grows with the data. A training flight's own delay is included in its groups' statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.features.base import FeatureEstimator, FeatureTransformer
from latewing.operators import frequencies as freq
from latewing.operators.daily_weather import DAILY_WEATHER_COLUMNS
from latewing.operators.lookup import HotKeys, join_lookup, join_lookup_per_column
from latewing.operators.reshape import explode_rows, unpivot_categorical
from latewing.sources.schemas import LABEL
from latewing.sources.staging import StagedTable, stage

STATISTICS = ("mean", "median", "std", "min", "max")

PLACE_KEYS = (
    "origin_city_name",
    "dest_city_name",
    "origin_airport_id",
    "dest_airport_id",
)
SCHEDULE_KEYS = (
    *PLACE_KEYS,
    "day",
    "month",
    "op_unique_carrier",
    "haul",
    "tail_num",
    "hour",
)
ALL_KEYS = (*DAILY_WEATHER_COLUMNS, *SCHEDULE_KEYS)

TRAFFIC_COLUMNS = ("outbound_flights", "inbound_flights")


@dataclass
class GroupStats(FeatureEstimator):
    """Adds ``<key>_delay_<statistic>`` columns with training delay statistics grouped by each key.

    With ``fall_back``, null or unseen key values get the global training statistics, except that a
    missing standard deviation (including for single-flight groups) defaults to the maximum across
    that key's groups. Otherwise, missing statistics stay null.
    """

    keys: tuple[str, ...] = ALL_KEYS
    statistics: tuple[str, ...] = STATISTICS
    fall_back: bool = True

    @property
    def outputs(self) -> tuple[str, ...]:
        """The output column names."""
        return tuple(
            _stat_name(key, stat) for key in self.keys for stat in self.statistics
        )

    def _fit(self, train_df: DataFrame) -> GroupStatsModel:
        # Append a constant key so a single scan computes both per-key and global statistics.
        keyed_df = train_df.withColumn("_everything", F.lit(""))
        table = _compute_group_stats(
            keyed_df, [*self.keys, "_everything"], self.statistics
        )
        fallbacks = self._fallbacks(table) if self.fall_back and table.n_rows else {}
        return GroupStatsModel(self.keys, self.statistics, table, fallbacks)

    def _fallbacks(self, table: StagedTable) -> dict[str, float]:
        max_df = table.rows.groupBy("position").agg(
            *(F.max(s).alias(s) for s in self.statistics)
        )
        max_by_position = {row.position: row.asDict() for row in max_df.collect()}
        global_stats = max_by_position[len(self.keys)]
        fallbacks = {}
        for (position, key), stat in product(enumerate(self.keys), self.statistics):
            defaults = (
                max_by_position.get(position, {}) if stat == "std" else global_stats
            )
            if defaults.get(stat) is not None:
                fallbacks[_stat_name(key, stat)] = defaults[stat]
        return fallbacks


@dataclass
class GroupStatsModel(FeatureTransformer):
    """Model fitted by ``GroupStats``. ``table`` has one row per (``position``, ``category``)."""

    keys: tuple[str, ...]
    statistics: tuple[str, ...]
    table: StagedTable
    fallbacks: dict[str, float]

    def _transform(self, flights: DataFrame) -> DataFrame:
        column_maps = {
            key: {_stat_name(key, s): s for s in self.statistics} for key in self.keys
        }
        return join_lookup_per_column(flights, self.table, column_maps, self.fallbacks)


def _stat_name(key: str, statistic: str) -> str:
    return f"{key}_delay_{statistic}"


def _compute_group_stats(
    flights: DataFrame, keys: Sequence[str], statistics: Sequence[str]
) -> StagedTable:
    agg_exprs = {
        "mean": freq.mean(),
        "median": freq.median(),
        "std": freq.stddev(),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    unpivoted_df = flights.select(unpivot_categorical(keys), LABEL).dropna()
    return stage(
        freq.count_values(unpivoted_df, LABEL, ["position", "category"])
        .groupBy("position", "category")
        .agg(*(agg_exprs[stat].alias(stat) for stat in statistics))
    )


@dataclass
class GroupMean(FeatureEstimator):
    """Adds the mean training delay per composite key and a 0/1 match flag, ``has_<output>``.

    If ``limit`` is set, only the ``limit`` most frequent keys are kept, with ties broken by
    ascending key. Unmatched rows get the global training mean and a flag of 0.
    """

    keys: tuple[str, ...] = ("origin", "dest")
    limit: int | None = None
    output: str | None = None

    @property
    def outputs(self) -> tuple[str, str]:
        """The names of the mean and match flag columns."""
        mean_col = self.output or "__".join(self.keys) + "_mean"
        return mean_col, f"has_{mean_col}"

    def _fit(self, train_df: DataFrame) -> GroupMeanModel:
        grouped = train_df.groupBy(*self.keys)
        table = stage(
            grouped.agg(F.count(LABEL).alias("n"), F.avg(LABEL).alias("mean"))
        )
        global_mean = table.rows.selectExpr(
            "try_divide(sum(n * mean), sum(n))"
        ).first()[0]
        model = GroupMeanModel(self.keys, self.outputs[0], table, global_mean)
        return (
            model
            if self.limit is None
            else model.most_frequent(self.limit, model.output)
        )


@dataclass
class GroupMeanModel(FeatureTransformer):
    """Model fitted by ``GroupMean``."""

    keys: tuple[str, ...]
    output: str
    table: StagedTable
    overall: float | None

    def most_frequent(self, limit: int, output: str) -> GroupMeanModel:
        """Return a copy of this model restricted to the ``limit`` most frequent composite keys."""
        top_groups_df = (
            self.table.rows.dropna().orderBy(F.desc("n"), *self.keys).limit(limit)
        )
        return replace(self, output=output, table=stage(top_groups_df))

    def _transform(self, flights: DataFrame) -> DataFrame:
        mean = F.col(self.output)
        return join_lookup(
            flights, self.table, on=self.keys, take={self.output: "mean"}
        ).withColumns(
            {
                self.output: F.coalesce(mean, F.lit(self.overall)),
                f"has_{self.output}": mean.isNotNull().cast("int"),
            }
        )


@dataclass
class Traffic(FeatureEstimator):
    """Adds training counts of origin departures and destination arrivals; unseen airports get 0."""

    def _fit(self, train_df: DataFrame) -> TrafficModel:
        endpoints = [(F.col("origin"), 1, 0), (F.col("dest"), 0, 1)]
        by_airport = train_df.select(
            explode_rows(["airport", *TRAFFIC_COLUMNS], endpoints)
        ).groupBy("airport")
        return TrafficModel(
            stage(by_airport.agg(*(F.sum(c).alias(c) for c in TRAFFIC_COLUMNS)))
        )


@dataclass
class TrafficModel(FeatureTransformer):
    """Model fitted by ``Traffic``."""

    table: StagedTable

    def _transform(self, flights: DataFrame) -> DataFrame:
        join_keys = [{"airport": F.col(side)} for side in ("origin", "dest")]
        enriched_df = flights
        hot_keys = HotKeys(flights, join_keys)
        for join_key, column in zip(join_keys, TRAFFIC_COLUMNS, strict=True):
            enriched_df = join_lookup(
                enriched_df, self.table, join_key, [column], {column: 0}, hot=hot_keys
            )
        return enriched_df
