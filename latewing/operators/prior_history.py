"""Lagged, point-in-time delay statistics for a flight's airport, route, carrier or aircraft.

Flights are pre-aggregated by key and date, so the cumulative window sees at most one row per day
even for hot keys. The results are attached to flights with an equi-join on key and date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.operators.cleaning import is_complete, keep_columns
from latewing.operators.lookup import HotKeys, join_lookup
from latewing.sources.schemas import LABEL
from latewing.sources.staging import StagedTable, stage

PRIOR_KEYS = {
    "origin": ("origin",),
    "dest": ("dest",),
    "route": ("origin", "dest"),
    "op_unique_carrier": ("op_unique_carrier",),
    "tail_num": ("tail_num",),
}
PRIOR_STATISTICS = ("n", "mean", "std")


def with_prior_delays(
    flights: DataFrame,
    past: DataFrame,
    lag_days: int,
    keys: Mapping[str, Sequence[str]] = PRIOR_KEYS,
) -> DataFrame:
    """Add ``<key>_prior_<statistic>`` from complete ``past`` flights at least ``lag_days`` earlier.

    ``flights`` may be ``past`` itself or scheduled flights. Null keys have no history.
    """
    builders = [
        partial(_build_cumulative_history, flights, past, columns, lag_days)
        for columns in keys.values()
    ]
    join_keys = {key: [*columns, "fl_date"] for key, columns in keys.items()}
    histories = dict(zip(keys, run_concurrently(flights.sparkSession, builders)))
    column_maps = {
        key: {f"{key}_prior_{name}": name for name in PRIOR_STATISTICS} for key in keys
    }
    enriched = flights
    hot_keys = HotKeys(flights, join_keys.values())
    # Join the largest histories first, so flights are shuffled while they have the fewest columns.
    for key in sorted(keys, key=lambda key: -histories[key].n_bytes):
        defaults = {f"{key}_prior_n": 0}
        enriched = join_lookup(
            enriched,
            histories[key],
            join_keys[key],
            column_maps[key],
            defaults,
            hot=hot_keys,
        )
    added_columns = [name for column_map in column_maps.values() for name in column_map]
    return keep_columns(enriched, [*flights.columns, *added_columns])


def _build_cumulative_history(
    flights: DataFrame, past: DataFrame, key: Sequence[str], lag_days: int
) -> StagedTable:
    delays = past.select(
        *key, "fl_date", F.when(is_complete(), F.col(LABEL)).alias("delay")
    )
    if flights is not past:
        delays = delays.unionByName(
            flights.select(*key, "fl_date"), allowMissingColumns=True
        )
    # Delays are whole minutes, so these sums are exact.
    agg_exprs = {
        "n": "count(delay)",
        "total": "sum(delay)",
        "squares": "sum(delay * delay)",
    }
    date_window = Window.partitionBy(*key).orderBy(F.unix_date("fl_date"))
    lagged_window = date_window.rangeBetween(Window.unboundedPreceding, -lag_days)
    return stage(
        delays.dropna(subset=list(key))
        .groupBy(*key, "fl_date")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .withColumns({name: F.sum(name).over(lagged_window) for name in agg_exprs})
        .filter("n > 0")
        .selectExpr(
            *key,
            "fl_date",
            "n",
            "total / n AS mean",
            "sqrt(try_divide(greatest(squares - total / n * total, 0), n - 1)) AS std",
        )
    )
