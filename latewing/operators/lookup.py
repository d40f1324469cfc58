"""Shared implementation of all joins between large fact tables and lookup tables.

A lookup is always a ``StagedTable`` of known size. A small one is broadcast to avoid shuffling the
fact table. A large one uses a shuffle hash join with the fact table's hot keys salted. Its
partitions are sized to fit a task's hash table, so the fact table is never sorted and cannot spill.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.sql_text import number, quoted
from latewing.operators.reshape import break_codegen_stage
from latewing.sources.staging import StagedTable, stage

BROADCAST_MAX_BYTES = 128 * 1024**2

# Target lookup bytes per task's hash table in a shuffle hash join.
_HASHED_BYTES_PER_TASK = 16 * 1024**2

# Number of salts a key gets per partition's worth of its rows.
_SALTS_PER_PARTITION = 4

_JOINS_PER_METHOD = 4
_PREFIX = "_lookup_"

# Join key column names, or a mapping from lookup key column to fact table expression.
JoinKeys = Sequence[str] | Mapping[str, Column]


@dataclass(frozen=True)
class RangeCondition:
    """An additional join condition: ``point`` lies in the lookup's interval [start, stop)."""

    point: Column
    start: str
    stop: str


@dataclass
class HotKeys:
    """The keys that would cause partition skew in any of several ``joins`` of the same ``facts``.

    Keys are counted lazily, when a join first needs a shuffle, in a single scan for all joins.
    """

    facts: DataFrame
    joins: Collection[JoinKeys]

    @cached_property
    def salts(self) -> DataFrame:
        """Each hot key's hash (``_hot_key``) and number of salt buckets (``_n_salts``)."""
        n_partitions = _get_shuffle_partitions(self.facts)
        hashes = [_key_hash(_key_expressions(on).values()) for on in self.joins]
        keys_df = self.facts.select(
            F.posexplode(F.array(*hashes)).alias("nth", "_hot_key")
        )
        counts = keys_df.groupBy("nth", "_hot_key").agg(F.count("*").alias("n"))
        row_fraction = F.col("n") / counts.agg(F.sum("n") / len(hashes)).scalar()
        n_salts = F.least(
            "n", F.ceil(row_fraction * n_partitions * _SALTS_PER_PARTITION)
        )
        hot_keys = counts.withColumn("_n_salts", n_salts).filter("_n_salts > 1")
        return stage(
            hot_keys.groupBy("_hot_key").agg(F.max("_n_salts").alias("_n_salts"))
        ).rows

    def mark(self, rows: DataFrame, key: Iterable[Column]) -> DataFrame:
        """Add each row's ``_n_salts``, which is 1 unless its key is hot."""
        # Safe to broadcast: fewer than ``_SALTS_PER_PARTITION`` hot keys per partition and join.
        joined = rows.join(
            F.broadcast(self.salts), _key_hash(key) == F.col("_hot_key"), "left"
        )
        return joined.withColumn("_n_salts", F.coalesce("_n_salts", F.lit(1))).drop(
            "_hot_key"
        )


def join_lookup(
    facts: DataFrame,
    lookup: StagedTable,
    on: JoinKeys,
    take: Sequence[str] | Mapping[str, str],
    defaults: Mapping[str, float] | None = None,
    in_range: RangeCondition | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join lookup columns onto ``facts``; unmatched rows get nulls.

    Args:
        on: join key column names, or a mapping from lookup key column to fact table expression.
        take: lookup columns to add, or a mapping from output name to lookup column.
        defaults: values that replace nulls, by output column.
        in_range: restricts a key's matches to the row whose interval contains a point.
        hot: the hot keys, if several joins share them or they are cheaper to find before a join.
    """
    keys = _key_expressions(on)
    column_mapping = (
        dict(take) if isinstance(take, Mapping) else {name: name for name in take}
    )
    temp_columns = [_PREFIX + name for name in lookup.rows.columns]

    rows = lookup.rows.toDF(*temp_columns)
    conditions = [key == _lookup_column(name) for name, key in keys.items()]
    if in_range:
        # Add the point as a column so it is computed once per fact row, not once per interval.
        facts = facts.withColumn("_point", in_range.point)
        point = F.col("_point")
        conditions += [
            point >= _lookup_column(in_range.start),
            point < _lookup_column(in_range.stop),
        ]
        temp_columns.append("_point")

    if _fits_broadcast(lookup):
        rows = F.broadcast(rows)
    elif not facts.isStreaming:
        facts, rows = _salt(facts, rows, keys, hot or HotKeys(facts, [keys]))
        n_tasks = math.ceil(lookup.n_bytes / _HASHED_BYTES_PER_TASK)
        n_tasks = max(n_tasks, _get_shuffle_partitions(facts))
        rows = rows.repartition(n_tasks, *map(_lookup_column, [*keys, "_salt"])).hint(
            "shuffle_hash"
        )
        conditions.append(F.col("_salt") == _lookup_column("_salt"))
        temp_columns += ["_salt", f"{_PREFIX}_salt"]

    exprs = {name: quoted(_PREFIX + source) for name, source in column_mapping.items()}
    for name in exprs.keys() & (defaults or {}):
        exprs[name] = f"coalesce({exprs[name]}, {number(defaults[name])})"
    projections = [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
    joined = facts.join(rows, conditions, "left")
    return joined.selectExpr(
        f"* EXCEPT ({', '.join(map(quoted, temp_columns))})", *projections
    )


def join_lookup_per_column(
    facts: DataFrame,
    lookup: StagedTable,
    take_by_column: Mapping[str, Mapping[str, str]],
    defaults: Mapping[str, float],
) -> DataFrame:
    """Join several columns to a single lookup table keyed by ``position`` and ``category``.

    Args:
        take_by_column: the ``take`` argument of ``join_lookup`` for each column, in position order.
        defaults: values that replace nulls, by output column.
    """
    shared = replace(
        lookup,
        rows=lookup.rows.withColumn("key", _composite_key("position", "category")),
    )
    enriched = facts
    for position, (column, take) in enumerate(take_by_column.items()):
        if position % _JOINS_PER_METHOD == 0:
            enriched = break_codegen_stage(enriched)
        # Broadcast a small table once for all columns. Split a large one, as most slices are small.
        matches_position = F.col("position") == position
        table = (
            shared
            if _fits_broadcast(shared)
            else stage(shared.rows.filter(matches_position))
        )
        on = {"key": _composite_key(position, quoted(column))}
        enriched = join_lookup(
            enriched, table, on, take, defaults, hot=HotKeys(facts, [on])
        )
    return break_codegen_stage(enriched)


def _composite_key(position: int | str, category: str) -> Column:
    return F.expr(f"concat({position}, ':', string({category}))")


def _fits_broadcast(lookup: StagedTable) -> bool:
    """Return whether the lookup is within the broadcast size threshold."""
    return lookup.n_bytes <= BROADCAST_MAX_BYTES


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lookup_column(name: str) -> Column:
    return F.col(quoted(_PREFIX + name))


def _key_expressions(on: JoinKeys) -> dict[str, Column]:
    return dict(on) if isinstance(on, Mapping) else {name: F.col(name) for name in on}


def _salt(
    facts: DataFrame, rows: DataFrame, keys: Mapping[str, Column], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key, and replicate its lookup rows once per salt.

    The salt is derived from the row's content, so it is deterministic across task retries.
    """
    hash_columns = (
        ["id"] if "id" in facts.columns else [quoted(name) for name in facts.columns]
    )
    salt = F.pmod(F.hash(*hash_columns), "_n_salts")
    salts = F.expr("sequence(0, _n_salts - 1)")
    facts = hot.mark(facts, keys.values()).withColumn("_salt", salt)
    rows = hot.mark(rows, map(_lookup_column, keys)).withColumn(
        f"{_PREFIX}_salt", F.explode(salts)
    )
    return facts.drop("_n_salts"), rows.drop("_n_salts")


def _key_hash(keys: Iterable[Column]) -> Column:
    """Hash the keys as strings, so equal int and bigint values get the same hash."""
    return F.xxhash64(*(key.cast("string") for key in keys))
