"""Distributed regression trees for large datasets. No single machine holds an entire deep tree.

The upper levels of each tree (the top tree) are trained level by level: one scan computes the
histograms for all trees, and Spark aggregates them and selects the splits. Once a node of an
unconstrained tree has few enough rows, they are shuffled to a task that trains the entire subtree
(branch) below it. Branches are stored in a table, and rows are shuffled to them in the same way for
prediction. Cross-validation stores no branches: the task that trains one also predicts with it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from latewing.models.binning import BinnedDataset, Binning, numbered
from latewing.models.branches import (
    CELL,
    CODES,
    ESTIMATES,
    LOT,
    MAX_DEPTH,
    ROW,
    ROWS_PER_BLOCK,
    Block,
    CodeLayout,
    TreeParams,
    SampleSpec,
    apply_branch,
    best_split,
    build_serialized_branch,
    combine_histograms,
    every_row,
    from_bytes,
    histograms,
    route_rows_to_nodes,
    to_bytes,
)
from latewing.models.regressor import ESTIMATE
from latewing.persistence import Storable
from latewing.sources.staging import StagedTable, stage

_ROWS_PER_BRANCH = 100_000
_ROWS_PER_TASK = 500_000

# Bounds the shuffle size, since each tree shuffles its own copy of the rows.
_TREES_PER_SHUFFLE = 25

# Spark reads thousands of rows per batch, so branches are stored in small chunks.
_BYTES_PER_PIECE = 8192

# Size limit for histograms cached for the next level. Without a cached parent histogram, both
# child histograms are computed from the rows.
_KEPT_HISTOGRAM_BYTES = 32 * 1024**2

_BRANCH_KEY = ["tree", "node"]
_SPLIT_SCHEMA = (
    "tree long, node long, gain double, column long, cut long, sides array<double>"
)
_LEAF_SCHEMA = f"{ROW} long, place long, value double"
_VALUES_COLUMN = "_values"


@dataclass(frozen=True)
class TopTree(Storable):
    """The upper levels of a tree.

    Splits are (node, feature, threshold), leaves are (node, value), and tips are branch roots.
    """

    number: int
    splits: tuple[tuple[int, int, int], ...]
    leaves: tuple[tuple[int, float], ...]
    tips: tuple[int, ...]


@dataclass(frozen=True)
class DistributedTreeEnsemble(Storable):
    """An ensemble that predicts the sum of its trees' outputs divided by ``divisor``."""

    binning: Binning
    crowns: tuple[TopTree, ...]
    branches: tuple[StagedTable, ...]
    divisor: int = 1

    def add_to(self, frame: DataFrame) -> DataFrame:
        rows = frame.withColumns(
            {CODES: self.binning.codes(), ESTIMATES: pack_estimates([0])}
        )
        if self.branches and not frame.isStreaming:
            rows = numbered(rows)
        rows = self.add_each(rows, [0] * len(self.crowns))
        predicted = rows.withColumn(
            ESTIMATE, F.col(ESTIMATE) + unpack_estimates()[0] / self.divisor
        )
        return predicted.drop(CODES, ROW, ESTIMATES)

    def add_each(
        self,
        rows: DataFrame,
        output_indices: Sequence[int],
        leaf_predictions: DataFrame | None = None,
    ) -> DataFrame:
        """Add each tree's prediction to ``ESTIMATES`` at that tree's output index.

        Expects rows with bin codes and row IDs. Streaming rows cannot be shuffled to the branches
        and joined back, so all branches are loaded into memory instead. Trees without stored
        branches use ``leaf_predictions``, the result of ``predict_branch_leaves``.
        """
        layout = self.binning.layout
        top_trees = [*map(astuple, self.crowns)]
        n_outputs = max(output_indices) + 1
        index_by_tree = {
            top_tree.number: index
            for top_tree, index in zip(self.crowns, output_indices, strict=True)
        }
        local_branches = defaultdict(bytearray)
        branch_sums = F.array().cast("array<double>")
        if self.branches and rows.isStreaming:
            for tree, node, _, content in sorted(self._pieces().collect()):
                local_branches[tree, node] += content
        elif self.branches:
            leaf_predictions = self._branch_values(rows, index_by_tree)
        if leaf_predictions is not None:
            sums = [
                F.expr(f"sum(if(place = {index}, value, 0))")
                for index in range(n_outputs)
            ]
            sums_by_row = leaf_predictions.groupBy(ROW).agg(
                F.array(*sums).alias(_VALUES_COLUMN)
            )
            rows = rows.join(sums_by_row.hint("merge"), ROW, "left")
            branch_sums = F.coalesce(
                _VALUES_COLUMN, F.array_repeat(F.lit(0.0), n_outputs)
            )

        def add_predictions(
            packed_codes: pa.Array, estimates: pa.Array, branch_values: pa.Array
        ) -> pa.Array:
            codes = layout.decode([packed_codes])
            values = from_bytes([estimates], float).copy()
            if len(branch_values := branch_values.flatten()):
                values += branch_values.to_numpy().reshape(-1, n_outputs).T
            for tree, splits, leaves, branch_roots in top_trees:
                terminals = {
                    **dict(leaves),
                    **{
                        node: None
                        for node in branch_roots
                        if (tree, node) in local_branches
                    },
                }
                node_rows = route_rows_to_nodes(
                    splits, list(terminals), codes, np.arange(len(packed_codes))
                )
                for (node, value), row_indices in zip(terminals.items(), node_rows):
                    if value is None:
                        value = apply_branch(
                            local_branches[tree, node], codes[:, row_indices]
                        )
                    values[index_by_tree[tree]][row_indices] += value
            return to_bytes(values)

        updated_estimates = F.arrow_udf(add_predictions, "binary")(
            CODES, ESTIMATES, branch_sums
        )
        return rows.withColumn(ESTIMATES, updated_estimates).drop(_VALUES_COLUMN)

    def _pieces(self) -> DataFrame:
        return reduce(DataFrame.union, (table.rows for table in self.branches))

    def _branch_values(
        self, rows: DataFrame, index_by_tree: dict[int, int]
    ) -> DataFrame:
        """Return the output index and leaf value for each branch that a row reaches.

        Branches that receive many rows are replicated under a salted key to mitigate skew.
        """
        layout = self.binning.layout

        def predict_branch(
            key: tuple, packed_rows: pa.Table, chunks: pa.Table
        ) -> pa.Table:
            row_ids = np.zeros(0, np.int64)
            values = np.zeros(0)
            if len(packed_rows) and len(chunks):
                codes, row_ids = layout.unpack(packed_rows, np.int64)
                branch = b"".join(chunks.sort_by("start")["content"].to_pylist())
                values = apply_branch(branch, codes)
            output_index = np.full(len(values), index_by_tree[key[0].as_py()])
            return pa.table({ROW: row_ids, "place": output_index, "value": values})

        packed_rows = _pack_branch_rows(
            rows.select(ROW, CODES), layout, self.crowns, every_row
        )
        row_counts = stage(
            packed_rows.groupBy(_BRANCH_KEY).agg(F.sum("n").alias("n"))
        ).rows
        replica_counts = F.broadcast(
            row_counts.selectExpr(
                *_BRANCH_KEY, f"ceil(n / {ROWS_PER_BLOCK}) AS n_copies"
            )
        )
        n_tasks = _n_tasks(rows, row_counts.agg(F.sum("n")).first()[0] or 0)
        salted_key = [*_BRANCH_KEY, "copy"]

        def group_by_salted_key(frame: DataFrame, salt_expr: str) -> GroupedData:
            salted = (
                frame.join(replica_counts, _BRANCH_KEY)
                .withColumn("copy", F.expr(salt_expr))
                .drop("n_copies")
            )
            return salted.repartition(n_tasks, *salted_key).groupBy(salted_key)

        row_groups = group_by_salted_key(packed_rows, "pmod(xxhash64(cargo), n_copies)")
        branch_groups = group_by_salted_key(
            self._pieces(), "explode(sequence(0, n_copies - 1))"
        )
        return row_groups.cogroup(branch_groups).applyInArrow(
            predict_branch, _LEAF_SCHEMA
        )


@dataclass(frozen=True)
class _Split:
    """A node's best split, with its reduction in squared error and the sums for both children."""

    gain: float = 0.0
    column: int = 0
    cut: int = 0
    sides: tuple[complex, complex] = (0j, 0j)


def pack_estimates(values: Sequence[float]) -> Column:
    """Serialize the values as a binary literal for the ``ESTIMATES`` column."""
    return F.lit(np.array(values, float).tobytes())


def unpack_estimates() -> Column:
    """Deserialize the ``ESTIMATES`` column into an array of doubles."""

    def unpack(estimates: pa.Array) -> pa.Array:
        values = from_bytes([estimates], float)
        offsets = len(values) * np.arange(len(estimates) + 1, dtype="int32")
        return pa.ListArray.from_arrays(offsets, values.T.ravel())

    return F.arrow_udf(unpack, "array<double>")(ESTIMATES)


def grow(
    table: BinnedDataset,
    tree_specs: Sequence[tuple[SampleSpec, TreeParams]],
    first: int = 0,
) -> DistributedTreeEnsemble:
    """Train trees in parallel, numbered from ``first``. Trees with the same sample share splits."""
    ensemble = grow_top_trees(table, tree_specs, first)
    specs_by_tree = dict(enumerate(tree_specs, first))
    deep_trees = [top_tree for top_tree in ensemble.crowns if top_tree.tips]
    batches = (
        deep_trees[i : i + _TREES_PER_SHUFFLE]
        for i in range(0, len(deep_trees), _TREES_PER_SHUFFLE)
    )
    return replace(
        ensemble,
        branches=tuple(
            _grow_branches(table, batch, specs_by_tree) for batch in batches
        ),
    )


def grow_top_trees(
    table: BinnedDataset,
    tree_specs: Sequence[tuple[SampleSpec, TreeParams]],
    first: int = 0,
) -> DistributedTreeEnsemble:
    """Train the same trees as ``grow``, but without their branches."""
    specs_by_tree = dict(enumerate(tree_specs, first))
    splits_by_sample = {sample: {} for sample, _ in tree_specs}
    histogram_cache = {}
    while True:
        top_trees = []
        pending_by_sample = defaultdict(set)
        for tree, (sample, params) in specs_by_tree.items():
            top_tree, pending_nodes = _build_top_tree(
                table, tree, params, splits_by_sample[sample]
            )
            top_trees.append(top_tree)
            if pending_nodes:
                pending_by_sample[sample].update(pending_nodes)
        if not pending_by_sample:
            break
        _find_splits(table, pending_by_sample, splits_by_sample, histogram_cache)
    return DistributedTreeEnsemble(table.binning, tuple(top_trees), ())


def predict_branch_leaves(
    table: BinnedDataset,
    tree_specs: Sequence[tuple[SampleSpec, TreeParams]],
    crowns: Sequence[TopTree],
    output_indices: Sequence[int],
    rows: DataFrame,
) -> DataFrame | None:
    """Return the output index and value of each branch leaf reached by ``rows``.

    The rows, a subset of ``table``, are sent to the task that trains each branch, so branches are
    never stored or shuffled. Returns None if no tree has branches.
    """
    layout, grain = table.binning.layout, table.grain
    index_by_tree = {
        top_tree.number: i
        for top_tree, i in zip(crowns, output_indices, strict=True)
        if top_tree.tips
    }
    if not index_by_tree:
        return None

    def sample_rows(tree: int, block: Block) -> tuple:
        return tree_specs[tree][0].of(block, layout)

    def fit_and_predict(
        key: tuple, train_rows: pa.Table, eval_rows: pa.Table
    ) -> pa.Table:
        tree, node = (field.as_py() for field in key)
        row_ids = np.zeros(0, np.int64)
        values = np.zeros(0)
        if len(train_rows) and len(eval_rows):
            codes, row_ids = layout.unpack(eval_rows, np.int64)
            branch = build_serialized_branch(
                node, train_rows, layout, *tree_specs[tree], grain, codes
            )
            values = apply_branch(branch, codes)
        output_index = np.full(len(values), index_by_tree[tree])
        return pa.table({ROW: row_ids, "place": output_index, "value": values})

    n_tasks = _n_tasks(rows, len(index_by_tree) * table.n_rows)
    train_groups, eval_groups = (
        _pack_branch_rows(frame, layout, crowns, select_rows)
        .repartition(n_tasks, *_BRANCH_KEY)
        .groupBy(_BRANCH_KEY)
        for frame, select_rows in (
            (table.rows.drop(ROW), sample_rows),
            (rows.select(ROW, CODES), every_row),
        )
    )
    return train_groups.cogroup(eval_groups).applyInArrow(fit_and_predict, _LEAF_SCHEMA)


def _build_top_tree(
    table: BinnedDataset, tree: int, params: TreeParams, known: dict[int, _Split]
) -> tuple[TopTree, list[int]]:
    """Return a top tree built best-first from the known splits, and the nodes still to evaluate."""
    max_depth = MAX_DEPTH if params.max_depth is None else params.max_depth
    leaf_stats = {1: sum(known[1].sides) if known else complex(table.n_rows)}
    splits, branch_roots, pending_nodes, split_heap, new_nodes = [], [], [], [], [1]
    while len(splits) + 1 != params.max_leaves:
        for node in (node for node in new_nodes if node.bit_length() <= max_depth):
            if params.max_depth is None and leaf_stats[node].real <= _ROWS_PER_BRANCH:
                branch_roots.append(node)
                del leaf_stats[node]
            elif node not in known:
                pending_nodes.append(node)
            elif known[node].gain > 0:
                heappush(split_heap, (-known[node].gain, node))
        if not split_heap:
            break
        _, node = heappop(split_heap)
        splits.append((node, known[node].column, known[node].cut))
        new_nodes = [2 * node, 2 * node + 1]
        leaf_stats.update(zip(new_nodes, known[node].sides, strict=True))
        del leaf_stats[node]
    values = params.leaf_values(
        np.array(list(leaf_stats.values()), complex), table.grain
    ).tolist()
    return (
        TopTree(
            tree,
            tuple(splits),
            tuple(zip(leaf_stats, values, strict=True)),
            tuple(branch_roots),
        ),
        pending_nodes,
    )


def _find_splits(
    table: BinnedDataset,
    wanted: dict[SampleSpec, set[int]],
    known: dict[SampleSpec, dict[int, _Split]],
    kept: dict[tuple[SampleSpec, int], bytes],
) -> None:
    """Find the best split for each node in ``wanted`` in a single scan and add it to ``known``.

    If a parent's histogram is cached in ``kept``, only the smaller child's is computed from the
    rows, and its sibling's is derived by subtraction. The new histograms replace the cached ones.
    """
    layout = table.binning.layout
    samples = list(wanted)
    requests = []
    parent_histograms = {}
    for tree, (sample, nodes) in enumerate(wanted.items()):
        nodes_to_scan = set()
        for node in nodes:
            if parent := kept.get((sample, node // 2)):
                left, right = known[sample][node // 2].sides
                node = node // 2 * 2 + (right.real < left.real)
                parent_histograms[tree, node] = parent
            nodes_to_scan.add(node)
        splits = [
            (node_id, split.column, split.cut)
            for node_id, split in known[sample].items()
        ]
        requests.append((sample, splits, sorted(nodes_to_scan)))
    pending_nodes = list(wanted.values())
    max_node_bytes = _KEPT_HISTOGRAM_BYTES // sum(map(len, pending_nodes))

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in layout.blocks(batches):
            for tree, (sample, splits, nodes) in enumerate(requests):
                codes, sums, rows = sample.of(block, layout)
                node_rows = route_rows_to_nodes(splits, nodes, codes, rows)
                if any(map(len, node_rows)):
                    node_histograms = histograms(
                        codes, sums, node_rows, sample.columns(layout)
                    )
                    key = {"tree": [tree] * len(nodes), "node": nodes}
                    yield pa.record_batch(
                        key | {"cells": [hist.tobytes() for hist in node_histograms]}
                    )

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = defaultdict(lambda: np.zeros(0, CELL))
        records = []
        for batch in batches:
            for tree, node, cells in zip(*batch.to_pydict().values()):
                merged[tree, node] = combine_histograms(
                    merged[tree, node], np.frombuffer(cells, CELL)
                )
        for tree, node in merged.keys() & parent_histograms.keys():
            parent = np.frombuffer(parent_histograms[tree, node], CELL)
            merged[tree, node ^ 1] = combine_histograms(parent, merged[tree, node], -1)
        for (tree, node), cells in merged.items():
            if node in pending_nodes[tree] and len(cells):
                gain, feature, threshold, child_sums = best_split(
                    cells, layout.n_features
                )
                record = dict(
                    tree=tree,
                    node=node,
                    gain=gain,
                    column=feature,
                    cut=threshold,
                    sides=child_sums,
                )
                records.append(
                    record
                    | {
                        "cells": (
                            cells.tobytes() if cells.nbytes <= max_node_bytes else b""
                        )
                    }
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)

    best_splits = (
        table.rows.drop(ROW)
        .mapInArrow(compute_histograms, "tree long, node long, cells binary")
        .repartition(table.n_tasks, *_BRANCH_KEY)
        .mapInArrow(select_best_splits, f"{_SPLIT_SCHEMA}, cells binary")
    )
    kept.clear()
    for sample, nodes in wanted.items():
        known[sample].update(dict.fromkeys(nodes, _Split()))
    for (
        tree,
        node,
        gain,
        feature,
        threshold,
        child_sums,
        cells,
    ) in best_splits.collect():
        child_stats = complex(*child_sums[:2]), complex(*child_sums[2:])
        known[samples[tree]][node] = _Split(gain, feature, threshold, child_stats)
        kept[samples[tree], node] = cells


def _grow_branches(
    table: BinnedDataset,
    crowns: Sequence[TopTree],
    planned: dict[int, tuple[SampleSpec, TreeParams]],
) -> StagedTable:
    """Train the branches of the given top trees and stage them as serialized chunks."""
    layout, grain = table.binning.layout, table.grain

    def sample_rows(tree: int, block: Block) -> tuple:
        return planned[tree][0].of(block, layout)

    def fit_branch(key: tuple, packed_rows: pa.Table) -> pa.Table:
        tree, node = (field.as_py() for field in key)
        branch = build_serialized_branch(
            node, packed_rows, layout, *planned[tree], grain
        )
        chunks = [
            {
                "tree": tree,
                "node": node,
                "start": offset,
                "content": branch[offset : offset + _BYTES_PER_PIECE],
            }
            for offset in range(0, len(branch), _BYTES_PER_PIECE)
        ]
        return pa.Table.from_pylist(chunks)

    return stage(
        _pack_branch_rows(table.rows.drop(ROW), layout, crowns, sample_rows)
        .repartition(_n_tasks(table.rows, len(crowns) * table.n_rows), *_BRANCH_KEY)
        .groupBy(_BRANCH_KEY)
        .applyInArrow(fit_branch, "tree long, node long, start long, content binary")
    )


def _pack_branch_rows(
    rows: DataFrame,
    layout: CodeLayout,
    crowns: Sequence[TopTree],
    select_rows: Callable,
) -> DataFrame:
    """Pack the ``n`` rows of a block that reach a branch into one row to reduce shuffle cost.

    Given a tree and a block, ``select_rows`` returns the bin codes, a numeric payload per row, and
    the indices of the rows to include.
    """
    top_trees = [
        (top_tree.number, top_tree.splits, top_tree.tips)
        for top_tree in crowns
        if top_tree.tips
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in layout.blocks(batches):
            for tree, splits, branch_roots in top_trees:
                (codes, payload, selected), packed_rows = select_rows(tree, block), []
                for node, row_indices in zip(
                    branch_roots,
                    route_rows_to_nodes(splits, branch_roots, codes, selected),
                ):
                    if len(row_indices):
                        buffers = dict(
                            codes=codes.take(row_indices, 1).tobytes(),
                            cargo=payload[row_indices].tobytes(),
                        )
                        packed_rows.append(
                            {
                                "tree": tree,
                                "node": node,
                                "n": len(row_indices),
                                **buffers,
                            }
                        )
                if packed_rows:
                    yield pa.RecordBatch.from_pylist(packed_rows)

    return rows.mapInArrow(
        pack, "tree long, node long, n long, codes binary, cargo binary"
    )


def _n_tasks(frame: DataFrame, n_rows: int) -> int:
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_rows / _ROWS_PER_TASK))
