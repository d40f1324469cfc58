"""Ranks and running totals that avoid processing a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.operators.lookup import HotKeys, join_lookup
from latewing.sources.staging import stage

ROWS_PER_SLICE = 100_000
MAX_SLICES = 50_000

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, order: SortOrder, limit: int, rank: str) -> DataFrame:
    """Return the top ``limit`` rows by a total ordering, numbered from 1 in the column ``rank``.

    Each task emits only its local top rows, so the ranking window sees at most ``limit`` rows.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def with_rank(
    df: DataFrame, order: SortOrder, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties within a group."""
    return with_running_totals(df, order, by, **{rank: F.lit(1)})


def with_running_totals(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each named measure within its group, including the current row.

    ``order`` must have no ties within a group, and ``by`` and the measures must be non-null. The
    input is staged to get its row count; large inputs are range-partitioned and summed in parallel.
    """
    staged = stage(df)
    n_slices = min(math.ceil(staged.n_rows / ROWS_PER_SLICE), MAX_SLICES)
    if n_slices <= 1:
        return _with_window_sums(staged.rows, order, by, measures)

    # Range boundaries are sampled, so materialize the partition ids before reading them twice.
    partitioned = staged.rows.repartitionByRange(n_slices, *by, *order)
    sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id())).rows
    keys = [*by, "_slice"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    offsets = (
        sliced.groupBy(*keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in measures
            ),
        )
    )
    slice_sums = _with_window_sums(sliced, order, keys, measures)
    hot_keys = HotKeys(sliced, [keys])
    return (
        join_lookup(
            slice_sums,
            stage(offsets),
            on=keys,
            take=list(offset_cols.values()),
            hot=hot_keys,
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_cols[name]) for name in measures}
        )
        .drop("_slice", *offset_cols.values())
    )


def _with_window_sums(
    df: DataFrame, order: SortOrder, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in measures.items()}
    )
