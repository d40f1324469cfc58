"""Column profiling that scales to any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators import frequencies as freq
from latewing.operators.ranking import with_running_totals, with_rank
from latewing.operators.reshape import (
    name_at_position,
    unpivot_categorical,
    unpivot_numeric,
)
from latewing.sources.staging import stage
from latewing.sources.tables import append_literal_rows


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, stddev, min, max and exact quartiles for each column in one scan.

    Quartiles come from cumulative counts, so no task ever holds all values of a column.
    """
    counts = freq.count_values(
        df.select(unpivot_numeric(columns)), "value", ["position"]
    )
    counts = append_literal_rows(
        counts, [(position, None, 0) for position in range(len(columns))]
    )
    weight = F.when(F.col("value").isNotNull(), F.col("frequency")).otherwise(0)
    cumulative = with_running_totals(counts, ["value"], ["position"], reached=weight)
    stats = cumulative.groupBy("position").agg(
        freq.count().alias("n"), freq.mean().alias("mean")
    )
    q1, median, q3 = map(_quantile_from_running_counts, freq.QUARTILES)
    return (
        cumulative.join(F.broadcast(stats), "position")
        .groupBy(name_at_position(columns).alias("column_name"), "n")
        .agg(
            freq.count_nulls().alias("n_null"),
            F.first("mean").alias("mean_value"),
            freq.stddev(F.col("value") - F.col("mean")).alias("std_value"),
            F.min("value").alias("min_value"),
            q1.alias("q1"),
            median.alias("median_value"),
            q3.alias("q3"),
            F.max("value").alias("max_value"),
        )
    )


def _quantile_from_running_counts(level: float) -> Column:
    fractional_index = level * (F.col("n") - 1)
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value")))
        for index in (F.floor(fractional_index), F.ceil(fractional_index))
    )
    return lower + (fractional_index - F.floor(fractional_index)) * (upper - lower)


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each column ``position`` and non-null ``category``."""
    return (
        df.select(unpivot_categorical(columns))
        .filter(F.col("category").isNotNull())
        .groupBy("position", "category")
        .agg(F.count("*").alias("n"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank by frequency, breaking ties by string value."""
    counts = count_categories(df, columns)
    return with_rank(counts, [F.desc("n"), "category"], "rank", by=["position"]).select(
        name_at_position(columns).alias("column_name"),
        "category",
        "n",
        F.col("rank").cast("int").alias("frequency_rank"),
    )


def find_category_mismatches(
    reference: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find categories that occur only in ``reference`` ('absent') or only in ``batch`` ('unseen')."""
    reference_counts = count_categories(reference, columns).withColumnRenamed(
        "n", "n_known"
    )
    batch_counts = count_categories(batch, columns).withColumnRenamed("n", "n_batch")
    return (
        reference_counts.join(batch_counts, ["position", "category"], "full")
        .filter("n_known IS NULL OR n_batch IS NULL")
        .select(
            name_at_position(columns).alias("feature"),
            "category",
            F.when(F.col("n_batch").isNull(), "absent")
            .otherwise("unseen")
            .alias("gap"),
            F.coalesce("n_known", "n_batch").alias("n_rows"),
        )
    )


def crosstab(
    df: DataFrame, row_key: str, column_key: str, max_columns: int = 100_000
) -> DataFrame:
    """Return the count ``n`` for every cell of a contingency table, including empty cells.

    The values of ``column_key`` are the table's column labels, so it should be the low-cardinality
    key. Raises ``ValueError`` if it has more than ``max_columns`` distinct values.
    """
    non_null_df = df.filter(F.col(row_key).isNotNull() & F.col(column_key).isNotNull())
    counts = stage(
        non_null_df.groupBy(row_key, column_key).agg(F.count("*").alias("n"))
    )
    distinct_labels = counts.rows.select(column_key).distinct()
    if counts.n_rows > max_columns and distinct_labels.count() > max_columns:
        raise ValueError(f"{column_key} has more than {max_columns} values.")
    column_labels = counts.rows.agg(F.collect_set(column_key)).scalar()
    return (
        counts.rows.groupBy(row_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(column_key, "n"))).alias("cells")
        )
        .withColumn("headings", column_labels)
        .select(row_key, F.explode("headings").alias(column_key), "cells")
        .select(
            row_key,
            column_key,
            F.zeroifnull(F.try_element_at("cells", column_key)).alias("n"),
        )
    )
