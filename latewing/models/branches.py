"""Executor-side NumPy routines for training and applying trees on a partition's rows.

Rows are represented as ``codes``, a small integer per column and row, and ``sums``, a complex
number per row. Its real part is the weight and its imaginary part is the weighted target, so a
single addition accumulates both.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from latewing.models.regressor import FOLD, TARGET

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column names for the hash of a row's id and for its unique row number.
LOT, ROW = "_lot", "_row"

# Codes and estimates are packed into binary columns: wide rows transfer to Python far more slowly.
CODES, ESTIMATES = "_codes", "_estimates"

# Depth cap for trees with no explicit limit: MLlib cannot assign ids to deeper nodes.
MAX_DEPTH = 30

ROWS_PER_BLOCK = 200_000

# A branch (subtree) stores its nodes in breadth-first order.
NODE = np.dtype([("column", "<i2"), ("cut", "<i4"), ("value", "<f8")])
_LEAF = -1

# Sentinel threshold for the cell of rows without a slot, which no indicator can split off.
_NO_SLOT = -(2**31)

# Key spaces up to this size use a lookup table of at most 64 MB; larger ones use binary search.
_MAX_INDEXED_CELLS = 2**24

# A node's histogram stores its non-empty cells, sorted by column and then by code.
CELL = np.dtype([("key", "<i8"), ("sum", "<c16")])
_CODES_PER_COLUMN = 2**32

# With more possible cells per row than this, sorting the rows is cheaper than a dense histogram.
_CELLS_PER_ROW = 16

# Maps a 16-bit hash to a row's bootstrap sample count, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class CodeLayout:
    """Layout of an encoded row: each feature's bin, then each slot index plus 1 (0 if missing)."""

    n_features: int
    n_columns: int
    dtype: np.dtype

    def decode(self, chunks: list[pa.Array]) -> np.ndarray:
        return from_bytes(chunks, self.dtype).copy()

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= ROWS_PER_BLOCK:
                yield self._block(pa.Table.from_batches(buffered))
                buffered = []
        if buffered:
            yield self._block(pa.Table.from_batches(buffered))

    def unpack(
        self, packed_rows: pa.Table, kind: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize packed rows into their codes and one payload value of type ``kind`` each."""
        parts = (
            np.frombuffer(part, self.dtype) for part in packed_rows["codes"].to_pylist()
        )
        codes = np.hstack([part.reshape(self.n_columns, -1) for part in parts])
        return codes, np.frombuffer(b"".join(packed_rows["cargo"].to_pylist()), kind)

    def _block(self, rows: pa.Table) -> Block:
        block = {
            name: rows[name].to_numpy()
            for name in {*rows.column_names} - {CODES, ESTIMATES}
        }
        if ESTIMATES in rows.column_names:
            block[ESTIMATES] = from_bytes(rows[ESTIMATES].chunks, float)
        return {**block, CODES: self.decode(rows[CODES].chunks)}


@dataclass(frozen=True)
class SampleSpec:
    """Specifies the rows, target and inputs that a tree is trained on.

    Attributes:
        held_out: the fold excluded from training.
        bag: an odd seed for bootstrap sampling; None uses every row once.
        estimate: index of the ``ESTIMATES`` entry to subtract from the target.
        inputs: the features and indicators available for splits; None allows all.
    """

    held_out: int | None = None
    bag: int | None = None
    estimate: int | None = None
    inputs: tuple[int, ...] | None = None

    def columns(self, layout: CodeLayout) -> list[int]:
        features = [
            i for i in range(layout.n_features) if not self.inputs or i in self.inputs
        ]
        return [*features, *range(layout.n_features, layout.n_columns)]

    def of(
        self, block: Block, layout: CodeLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's codes and sums, and the indices of the rows with positive weight."""
        codes = block[CODES]
        first_slot = layout.n_features
        if self.inputs and first_slot < layout.n_columns:
            allowed = np.isin(
                codes[first_slot:], np.array(self.inputs) + 1 - first_slot
            )
            codes = np.vstack([codes[:first_slot], codes[first_slot:] * allowed])
        sums = np.empty(codes.shape[1], complex)
        weights = (
            _POISSON_LOOKUP[block[LOT] * self.bag >> 48]
            if self.bag
            else np.ones(len(sums), np.uint8)
        )
        if self.held_out is not None:
            weights *= block[FOLD] != self.held_out
        estimate = 0 if self.estimate is None else block[ESTIMATES][self.estimate]
        sums.real, sums.imag = weights, weights * (block[TARGET] - estimate)
        return codes, sums, np.flatnonzero(weights > 0)


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. A tree with a leaf limit also has a depth limit."""

    max_depth: int | None = None
    max_leaves: int | None = None
    learning_rate: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 0.0

    def leaf_values(self, sums: np.ndarray, resolution: float) -> np.ndarray:
        shrunk = np.sign(sums.imag) * np.maximum(
            np.abs(sums.imag) - self.leaf_penalty, 0
        )
        return (
            np.trunc(
                self.learning_rate * shrunk / np.maximum(sums.real, 1) / resolution
            )
            * resolution
        )


def to_bytes(columns: np.ndarray) -> pa.Array:
    """Serialize each row's values into a single binary value."""
    row_type = pa.binary(columns.itemsize * len(columns))
    data = pa.py_buffer(columns.T.tobytes())
    return pa.Array.from_buffers(row_type, columns.shape[1], [None, data]).cast(
        pa.binary()
    )


def from_bytes(chunks: list[pa.Array], dtype: np.dtype | type) -> np.ndarray:
    """Deserialize the output of ``to_bytes`` back into columns."""
    rows = pa.concat_arrays(chunks)
    data = rows.buffers()[2][: len(rows) * len(rows[0].as_py())]
    return np.frombuffer(data, dtype).reshape(len(rows), -1).T


def route_rows_to_nodes(
    splits: Sequence[tuple], nodes: Sequence[int], codes: np.ndarray, rows: np.ndarray
):
    """Return the rows that reach each node. The root is 1; node n has children 2n and 2n + 1."""
    split_by_node = {node: split for node, *split in splits}
    rows_by_node = {1: rows}
    for node in sorted(
        {node >> shift for node in nodes for shift in range(node.bit_length() - 1)}
    ):
        parent_rows, (column, threshold) = (
            rows_by_node[node // 2],
            split_by_node[node // 2],
        )
        goes_right = _goes_right(codes[column].take(parent_rows), threshold)
        rows_by_node[node] = parent_rows.compress(
            goes_right if node % 2 else ~goes_right
        )
    return [rows_by_node[node] for node in nodes]


def tally(
    node: np.ndarray, codes: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the node, code and sum of one column's non-empty cells, sorted by node and code."""
    min_code = int(codes.min())
    code_bits = (int(codes.max()) - min_code).bit_length()
    keys = node << code_bits
    keys += codes - min_code
    n_cells = keys.max() + 1
    if n_cells > _CELLS_PER_ROW * len(keys):
        cells, keys = np.unique(keys, return_inverse=True)
        totals = _add_up(keys, sums, len(cells))
    else:
        totals = _add_up(keys, sums, n_cells)
        cells = np.flatnonzero(totals.real > 0)
        totals = totals.take(cells)
    return cells >> code_bits, (cells & (2**code_bits - 1)) + min_code, totals


def histograms(
    codes: np.ndarray, sums: np.ndarray, members: list[np.ndarray], columns: list[int]
) -> list[np.ndarray]:
    """Build a histogram for each array of row indices in ``members``."""
    rows = np.concatenate(members)
    group, sums = np.repeat(range(len(members)), list(map(len, members))), sums.take(
        rows
    )
    column_stats = [tally(group, codes[i].take(rows), sums) for i in columns]
    group, code, sums = map(np.concatenate, zip(*column_stats))
    column = np.repeat(columns, [len(s[0]) for s in column_stats])
    cells = np.empty(len(code), CELL)
    cells["key"], cells["sum"] = column * _CODES_PER_COLUMN + code, sums
    ends = np.cumsum(np.bincount(group, minlength=len(members)))
    return np.split(cells.take(np.argsort(group, kind="stable")), ends[:-1])


def combine_histograms(
    first: np.ndarray, second: np.ndarray, sign: int = 1
) -> np.ndarray:
    """Add two histograms, or subtract the second from the first if ``sign`` is -1."""
    keys, inverse = np.unique(
        np.concatenate([first["key"], second["key"]]), return_inverse=True
    )
    cells = np.empty(len(keys), CELL)
    sums = np.concatenate([first["sum"], sign * second["sum"]])
    cells["key"], cells["sum"] = keys, _add_up(inverse, sums, len(keys))
    return cells.compress(cells["sum"].real > 0)


def best_split(
    histogram: np.ndarray, n_features: int
) -> tuple[float, int, int, list[float]]:
    """Find the split that most reduces the squared error.

    Returns the error reduction, column, threshold, and each child's weight and weighted target sum.
    """
    (columns, codes), sums = (
        np.divmod(histogram["key"], _CODES_PER_COLUMN),
        histogram["sum"],
    )
    thresholds = _cuts(columns, codes, n_features)
    totals = sums[columns == columns[0]].sum(keepdims=True)
    [gain], [best], [left] = _best_cells(
        sums, columns, thresholds, np.array([len(sums)]), totals
    )
    child_stats = np.array([left, totals[0] - left]).view(float).tolist()
    return (
        float(gain / totals[0].real),
        int(columns[best]),
        int(thresholds[best]),
        child_stats,
    )


def every_row(_: int, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codes, row numbers and indices of all rows in a block, regardless of the tree."""
    return block[CODES], block[ROW], np.arange(len(block[ROW]))


def build_serialized_branch(
    node: int,
    packed_rows: pa.Table,
    layout: CodeLayout,
    sample: SampleSpec,
    params: TreeParams,
    resolution: float,
    scoring_codes: np.ndarray | None = None,
) -> bytes:
    """Grow the subtree rooted at ``node`` from the packed rows and serialize its nodes."""
    codes, sums = layout.unpack(packed_rows, complex)
    split_columns = [i for i in sample.columns(layout) if np.ptp(codes[i])]
    max_depth = MAX_DEPTH + 1 - node.bit_length()
    *splits, leaf_sums = grow_branch(
        codes, sums, split_columns, layout.n_features, max_depth, scoring_codes
    )
    return np.rec.fromarrays(
        [*splits, params.leaf_values(leaf_sums, resolution)], NODE
    ).tobytes()


def grow_branch(
    codes: np.ndarray,
    sums: np.ndarray,
    split_columns: list[int],
    n_features: int,
    max_depth: int,
    scoring_codes: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Grow a subtree and return each node's split column and threshold, and each leaf's sum.

    Most splits are highly unbalanced, so this uses histogram subtraction: only the smaller child's
    rows are aggregated, and the larger child's histogram is the parent's minus its sibling's.

    If the subtree will only be applied to ``scoring_codes``, only the nodes they reach are split.
    """
    rows = np.arange(len(sums))
    node = np.zeros(len(sums), np.intp)
    totals = sums.sum(keepdims=True)
    if not split_columns:
        return np.array([_LEAF]), np.array([0]), totals
    row_cells, cell_columns, cell_thresholds = _index_cells(
        codes, split_columns, n_features
    )
    targets = sums.imag / sums.real
    n_cells = len(cell_thresholds)
    levels = []
    if scoring_codes is not None:
        scoring_state = np.arange(scoring_codes.shape[1]), np.zeros(
            scoring_codes.shape[1], np.intp
        )
    # The histograms of the nodes that can still split are concatenated, omitting empty cells.
    active_nodes = np.array([0])
    sizes = np.array([n_cells])
    cells = np.arange(n_cells)
    cell_sums = _add_up(row_cells.ravel(), sums.repeat(len(split_columns)), n_cells)
    while len(active_nodes) and len(levels) < max_depth:
        columns = np.full(len(totals), _LEAF)
        thresholds = np.zeros(len(totals), int)
        gains, best, left = _best_cells(
            cell_sums,
            cell_columns.take(cells),
            cell_thresholds.take(cells),
            sizes,
            totals[active_nodes],
        )
        split_nodes = active_nodes[gains > 0]
        best = cells[best[gains > 0]]
        left = left[gains > 0]
        columns[split_nodes], thresholds[split_nodes] = (
            cell_columns[best],
            cell_thresholds[best],
        )
        levels.append((columns, thresholds, totals * (columns == _LEAF)))
        children = 2 * np.cumsum(columns != _LEAF) - 2
        rows, node = _descend(codes, rows, node, columns, thresholds, children)
        right = totals[split_nodes] - left
        totals = np.empty(2 * len(split_nodes), complex)
        totals[children[split_nodes]], totals[children[split_nodes] + 1] = left, right

        can_split = _varies(targets.take(rows), node, len(totals))
        if scoring_codes is not None:
            scoring_state = _descend(
                scoring_codes, *scoring_state, columns, thresholds, children
            )
            can_split &= np.bincount(scoring_state[1], minlength=len(totals)) > 0
        if len(levels) == max_depth or not can_split.any():
            break
        smaller = children[active_nodes]
        smaller[gains > 0] += right.real < left.real
        needs_histogram = (gains > 0) & (can_split[smaller] | can_split[smaller ^ 1])
        parent = np.full(len(totals), -1)
        parent[smaller[needs_histogram]] = np.flatnonzero(needs_histogram)
        smaller_idx = np.flatnonzero((parent >= 0).take(node))
        keys = (
            row_cells.take(rows[smaller_idx], 0)
            + n_cells * parent[node[smaller_idx], None]
        )
        positions = _find_key_positions(
            (n_cells * np.arange(len(active_nodes))).repeat(sizes) + cells, keys.ravel()
        )
        smaller_sums = _add_up(
            positions,
            sums.take(rows[smaller_idx]).repeat(len(split_columns)),
            len(cells),
        )
        next_level = []
        for child, child_sums in (
            (smaller, smaller_sums),
            (smaller ^ 1, cell_sums - smaller_sums),
        ):
            is_active = needs_histogram & can_split[child]
            cell_idx = np.flatnonzero((child_sums.real > 0) & is_active.repeat(sizes))
            ends = np.searchsorted(cell_idx, np.cumsum(sizes)[is_active])
            next_level.append(
                (
                    child[is_active],
                    np.diff(ends, prepend=0),
                    cells.take(cell_idx),
                    child_sums.take(cell_idx),
                )
            )
        active_nodes, sizes, cells, cell_sums = map(np.concatenate, zip(*next_level))
    levels.append((np.full(len(totals), _LEAF), np.zeros(len(totals), int), totals))
    return tuple(map(np.concatenate, zip(*levels)))


def apply_branch(branch: bytes, codes: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches in a serialized subtree."""
    nodes = np.frombuffer(branch, NODE)
    columns = nodes["column"].astype(np.intp)
    thresholds = nodes["cut"].copy()
    children = 2 * np.cumsum(columns != _LEAF) - 1
    rows = np.arange(codes.shape[1])
    node_by_row = np.zeros(codes.shape[1], np.intp)
    codes = np.ascontiguousarray(codes)
    node = node_by_row
    while len(rows):
        rows, node = _descend(codes, rows, node, columns, thresholds, children)
        node_by_row[rows] = node
    return nodes["value"][node_by_row]


def _index_cells(
    codes: np.ndarray, split_columns: list[int], n_features: int
) -> tuple[np.ndarray, ...]:
    """Return each row's cell index per split column, and each cell's column and threshold."""
    row_cells = np.empty((len(split_columns), codes.shape[1]), np.int32)
    distinct_codes = []
    for column_cells, column in zip(row_cells, split_columns):
        present = np.bincount(codes[column]) > 0
        column_cells[:] = (np.cumsum(present) - 1 + sum(map(len, distinct_codes))).take(
            codes[column]
        )
        distinct_codes.append(np.flatnonzero(present))
    columns = np.repeat(
        np.array(split_columns, np.int16), list(map(len, distinct_codes))
    )
    return (
        row_cells.T.copy(),
        columns,
        _cuts(columns, np.concatenate(distinct_codes), n_features),
    )


def _cuts(columns: np.ndarray, codes: np.ndarray, n_features: int) -> np.ndarray:
    slots = np.where(codes > 0, -codes, _NO_SLOT)
    return np.where(columns < n_features, codes, slots).astype(np.int32)


def _best_cells(
    cell_sums, columns, thresholds, sizes, totals
) -> tuple[np.ndarray, ...]:
    """Return the gain, cell index and left sum of each histogram's best split (the first on ties).

    The gain is the reduction in squared error multiplied by the node's total weight.
    """
    starts = np.cumsum(sizes) - sizes
    column_starts = np.empty(len(cell_sums), bool)
    np.not_equal(columns[1:], columns[:-1], out=column_starts[1:])
    column_starts[starts] = True
    column_starts = np.flatnonzero(column_starts)
    left = cell_sums.copy()
    # Each column sums to its node's total, so subtracting that total resets the cumulative sum.
    left[column_starts[1:]] -= totals.repeat(len(column_starts) // len(totals))[:-1]
    np.cumsum(left, out=left)
    slots = np.flatnonzero(thresholds < 0)
    left[slots] = cell_sums.take(slots)
    left[thresholds == _NO_SLOT] = 0
    right = totals.repeat(sizes)
    right -= left
    gains = left.imag * right.real
    gains -= right.imag * left.real
    gains *= gains
    gains /= np.maximum(left.real * right.real, 1)
    max_gains = np.maximum.reduceat(gains, starts)
    best = np.flatnonzero(gains == max_gains.repeat(sizes))
    best = best[np.searchsorted(best, starts)]
    return max_gains, best, left[best]


def _find_key_positions(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``."""
    if sorted_keys[-1] >= _MAX_INDEXED_CELLS:
        return np.searchsorted(sorted_keys, keys)
    index = np.empty(sorted_keys[-1] + 1, np.int32)
    index[sorted_keys] = np.arange(len(sorted_keys), dtype=np.int32)
    return index.take(keys)


def _varies(values: np.ndarray, node: np.ndarray, n_nodes: int) -> np.ndarray:
    reference = np.empty(n_nodes)
    varies = np.zeros(n_nodes, bool)
    reference[node] = values
    varies[node.compress(values != reference.take(node))] = True
    return varies


def _descend(
    codes, rows, node, columns, thresholds, children
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that have not reached a leaf, and the child node each is routed to."""
    active_idx = np.flatnonzero((columns != _LEAF).take(node))
    if len(active_idx) < len(rows):
        rows = rows.take(active_idx)
        node = node.take(active_idx)
    split_codes = codes.take((columns * codes.shape[1]).take(node) + rows)
    return rows, children.take(node) + _goes_right(split_codes, thresholds.take(node))


def _goes_right(codes: np.ndarray, thresholds: np.ndarray | int) -> np.ndarray:
    """Return a mask of the codes that are routed to the right child.

    Bins up to and including the threshold go left. A negative threshold encodes the only slot
    that goes left.
    """
    return (codes > thresholds) & (codes != -thresholds)


def _add_up(keys: np.ndarray, sums: np.ndarray, n_keys: int) -> np.ndarray:
    totals = np.zeros(n_keys, complex)
    np.add.at(totals, keys, sums)
    return totals
