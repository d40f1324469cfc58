"""Bin training features once for reuse across all trees, hyperparameter settings and folds."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.sql_text import quoted
from latewing.models.branches import (
    CODES,
    LOT,
    ROW,
    ROWS_PER_BLOCK,
    CodeLayout,
    to_bytes,
)
from latewing.models.regressor import FOLD, TARGET
from latewing.operators.reshape import break_codegen_stage
from latewing.persistence import Storable
from latewing.sources.staging import StagedTable, stage

# Matches the default ``maxBins`` of MLlib's trees.
MAX_BINS = 32

_FEWEST_ROWS_PER_TASK = 20_000

# Mantissa bits available for a sum of targets, and the minimum bits of precision kept per target.
_SUM_BITS, _TARGET_BITS = 51, 24


@dataclass(frozen=True)
class Binning(Storable):
    """The upper ``edges`` of all but the last bin of each feature. Slot columns are not binned."""

    features: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]
    slots: tuple[str, ...]
    n_slots: int

    @property
    def layout(self) -> CodeLayout:
        dtype = np.min_scalar_type(max(MAX_BINS, self.n_slots))
        return CodeLayout(
            len(self.features), len(self.features) + len(self.slots), dtype
        )

    def codes(self) -> Column:
        """Return a binary column that packs each row's bin indices and slot codes."""
        layout, edges = self.layout, self.edges

        def encode(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy().reshape(-1, layout.n_columns).T
            bins = [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(edges, values)
            ]
            return to_bytes(
                np.array([*bins, *values[len(edges) :]]).astype(layout.dtype)
            )

        slot_exprs = [f"coalesce({quoted(name)} + 1, 0)" for name in self.slots]
        return F.arrow_udf(encode, "binary")(
            _doubles([*map(quoted, self.features), *slot_exprs])
        )


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training data with ``ROW``, ``LOT``, ``FOLD``, ``TARGET`` and ``CODES`` columns.

    Targets and leaf values are quantized to multiples of ``grain``, a small power of two. This makes
    their sums exact, so trees and predictions do not depend on the aggregation order across tasks.
    """

    rows: DataFrame
    n_rows: int
    n_tasks: int
    binning: Binning
    grain: float

    @classmethod
    def of(
        cls,
        examples: StagedTable,
        features: tuple[str, ...],
        slots: tuple[str, ...],
        n_slots: int,
    ) -> BinnedDataset:
        binning = Binning(
            features, _compute_bin_edges(examples, features), slots, n_slots
        )
        n = examples.n_rows
        _, exponent = math.frexp(examples.rows.agg(F.max(F.abs(TARGET))).first()[0])
        quantization_step = 2.0 ** (
            exponent - max(_SUM_BITS - n.bit_length(), _TARGET_BITS)
        )
        n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            max(n / ROWS_PER_BLOCK, min(n_cores, n / _FEWEST_ROWS_PER_TASK))
        )
        binned_df = examples.rows.select(
            F.xxhash64("id").alias(LOT),
            F.coalesce(FOLD, F.lit(-1)).alias(FOLD),
            (
                (F.col(TARGET) / quantization_step).cast("long") * quantization_step
            ).alias(TARGET),
            binning.codes().alias(CODES),
        )
        return cls(
            numbered(binned_df.repartition(n_tasks, LOT)),
            n,
            n_tasks,
            binning,
            quantization_step,
        )


def numbered(df: DataFrame) -> DataFrame:
    """Add a ``ROW`` id. The ids depend on partitioning, so materialize them to keep them stable."""
    return stage(df.withColumn(ROW, F.monotonically_increasing_id())).rows


def _compute_bin_edges(
    examples: StagedTable, features: tuple[str, ...]
) -> tuple[tuple[float, ...], ...]:
    """Compute quantile bin edges, using one bin per distinct value for low-cardinality features."""
    value_counts = (
        break_codegen_stage(
            examples.rows.select(_doubles(list(map(quoted, features))).alias("numbers"))
        )
        .select(F.posexplode("numbers").alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    feature_window = Window.partitionBy("position")
    ordered_window = feature_window.orderBy("value")
    quantile = (F.sum("n").over(ordered_window) - F.col("n") / 2) / examples.n_rows
    per_value_bin = F.when(
        F.count("*").over(feature_window) <= MAX_BINS,
        F.row_number().over(ordered_window),
    )
    bins = value_counts.select(
        "position",
        "value",
        per_value_bin.otherwise(F.floor(quantile * MAX_BINS)).alias("bin"),
        ((F.col("value") + F.lead("value").over(ordered_window)) / 2).alias("edge"),
    )
    edges_df = bins.groupBy("position", "bin").agg(F.max_by("edge", "value")).dropna()
    edges = [[] for _ in features]
    for feature_index, _, edge in sorted(edges_df.collect()):
        edges[feature_index].append(edge)
    return tuple(map(tuple, edges))


def _doubles(values: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({value})' for value in values)})")
