"""Sums of cross-products (Gram matrices), the sufficient statistics for least squares and PCA.

Each task computes partial sums, which Spark then aggregates. The result has one row per pair of
columns that are ever non-zero together, regardless of the number of input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.sql_text import quoted
from latewing.sources.staging import StagedTable, stage

# A dense matrix this wide takes 128 MB.
MAX_WIDTH = 4096

# Matrices up to this size are collected to the driver; larger ones are multiplied on the executors.
MAX_LOCAL_BYTES = 128 * 1024**2
_BYTES_PER_CELL = 16

# Collect the matrices of all groups at once only if they fit in this fraction of MAX_LOCAL_BYTES.
_SMALL_FRACTION = 1 / 8

# Rearrange collected cells in chunks of this size, since it takes several temporary copies.
_CELLS_PER_SLICE = 250_000

# Number of input values a task buffers and aggregates before emitting partial sums.
_VALUES_PER_BLOCK = 4_000_000

# A variance below this fraction of the mean square is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Gram matrix of an intercept (row and column 0) followed by the input columns."""

    products: np.ndarray

    @property
    def n(self) -> int:
        return int(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.products[0, 1:] / self.n

    @property
    def variances(self) -> np.ndarray:
        """Population variances, exactly 0 for a constant column."""
        return _variances(self.means, np.diag(self.products)[1:] / self.n)

    @property
    def scatter(self) -> np.ndarray:
        """Scatter matrix (sums of centered cross-products), exactly 0 for a constant column."""
        has_variance = self.variances > 0
        centered = self.products[1:, 1:] - self.n * np.outer(self.means, self.means)
        return centered * np.outer(has_variance, has_variance)


class SparseMoments:
    """``Moments`` for a few groups, stored as a sparse table with one cell per column pair."""

    def __init__(self, table: StagedTable, size: int):
        self.size = size
        self._table = table

    @property
    def groups(self) -> list[int]:
        """Sorted ids of the non-empty groups."""
        return sorted(self._margins)

    def margins(self, groups: Sequence[int]) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the row count, column means and column variances of the combined groups."""
        sums, squares = sum(self._margins[group] for group in groups)
        means = sums[1:] / sums[0]
        return int(sums[0]), means, _variances(means, squares[1:] / sums[0])

    def dense(self, groups: Sequence[int]) -> Moments:
        """Return the moments of the combined groups as a dense matrix."""
        if self.size > MAX_WIDTH:
            raise ValueError(
                f"{self.size} columns are too many for a matrix of {MAX_WIDTH}."
            )
        i, j, total = (
            self._local_cells(groups) if self._is_local else _arrays(self._sum(groups))
        )
        half = np.bincount(i * self.size + j, total, self.size**2).reshape(
            self.size, -1
        )
        half[np.diag_indices(self.size)] /= 2
        return Moments(half + half.T)

    def multiplier(self, groups: Sequence[int]) -> Callable[[np.ndarray], np.ndarray]:
        """Return a reusable matrix-vector product function for the combined groups.

        Groups have similar sparsity patterns, so their sum is about the size of a single group.
        """
        if self._is_local:
            return _make_local_matvec(*self._local_cells(groups), self.size)
        matrix = stage(self._sum(groups))
        if matrix.n_rows * _BYTES_PER_CELL <= MAX_LOCAL_BYTES:
            return _make_local_matvec(*_arrays(matrix.rows), self.size)
        return lambda vector: _distributed_matvec(matrix.rows, vector[None])[0]

    def times(self, groups: Sequence[int], vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix of the combined groups by each vector in a small batch."""
        if self._is_local:
            return np.array(list(map(self.multiplier(groups), vectors)))
        return _distributed_matvec(self._rows(groups), vectors)

    @property
    def _is_local(self) -> bool:
        return self._table.n_rows * _BYTES_PER_CELL <= _SMALL_FRACTION * MAX_LOCAL_BYTES

    @cached_property
    def _collected(self) -> dict[int, list[np.ndarray]]:
        """Collected cells by group: all for a small table, otherwise the first row and diagonal."""
        df = self._table.rows
        group_ids, *cells = _arrays(
            df if self._is_local else df.filter("i = 0 OR i = j")
        )
        return {
            int(key): [arr[group_ids == key] for arr in cells]
            for key in np.unique(group_ids)
        }

    @cached_property
    def _margins(self) -> dict[int, np.ndarray]:
        return {
            group: np.stack(
                [
                    np.bincount(j[mask], total[mask], self.size)
                    for mask in (i == 0, i == j)
                ]
            )
            for group, (i, j, total) in self._collected.items()
        }

    def _local_cells(self, groups: Sequence[int]) -> list[np.ndarray]:
        return [
            np.concatenate(arrays) for arrays in zip(*map(self._collected.get, groups))
        ]

    def _rows(self, groups: Sequence[int]) -> DataFrame:
        return self._table.rows.filter(F.col("group").isin(list(groups)))

    def _sum(self, groups: Sequence[int]) -> DataFrame:
        return self._rows(groups).groupBy("i", "j").agg(F.sum("total").alias("total"))


def compute_sparse_moments(
    frame: DataFrame,
    columns: Sequence[str],
    by: str | None = None,
    slots: Sequence[str] = (),
    n_slots: int = 0,
) -> SparseMoments:
    """Compute the moments of non-null ``columns`` for each group.

    ``by`` is a low-cardinality integer column; without it, all rows belong to group 0.

    Each ``slots`` column holds either null or the index of an active feature among ``n_slots``
    additional one-hot features. Only active features are counted, so the cost per row does not
    depend on ``n_slots``.
    """
    size = 1 + len(columns) + n_slots
    # Null slots map to a sentinel index just outside the matrix.
    exprs = [
        quoted(by) if by else "0",
        "1D",
        *(f"double({quoted(name)})" for name in columns),
    ]
    exprs += [
        f"coalesce({quoted(name)} + {1 + len(columns)}, {size})" for name in slots
    ]
    cells = (
        frame.selectExpr(*(f"{expr} AS c{index}" for index, expr in enumerate(exprs)))
        .mapInArrow(
            _make_block_multiplier(1 + len(columns), size),
            "group int, i int, j int, total double",
        )
        .groupBy("group", "i", "j")
        .agg(F.sum("total").alias("total"))
    )
    return SparseMoments(stage(cells), size)


def collect_moments(
    frame: DataFrame,
    columns: Sequence[str],
    by: str | None = None,
    slots: Sequence[str] = (),
    n_slots: int = 0,
) -> dict[int, Moments]:
    """Collect the result of ``compute_sparse_moments`` as one dense matrix per group."""
    moments = compute_sparse_moments(frame, columns, by, slots, n_slots)
    return {group: moments.dense([group]) for group in moments.groups}


def _variances(means: np.ndarray, mean_squares: np.ndarray) -> np.ndarray:
    variances = mean_squares - means**2
    return np.where(variances > _VARIANCE_TOLERANCE * mean_squares, variances, 0.0)


def _arrays(frame: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in frame.toArrow().columns]


def _make_local_matvec(
    i: np.ndarray, j: np.ndarray, total: np.ndarray, size: int
) -> Callable:
    """Build a driver-side matrix-vector product function from the cells of a symmetric matrix.

    Most cells belong to a few columns that co-occur with nearly all others, such as numeric
    features and month indicators. These go in a dense block, which needs no indices and is much
    faster.
    """
    chunks = [
        slice(start, start + _CELLS_PER_SLICE)
        for start in range(0, len(total), _CELLS_PER_SLICE)
    ]
    counts = sum(
        np.bincount(idx[chunk], minlength=size) for chunk in chunks for idx in (i, j)
    )

    def orient_by_density(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        swap = counts[j[chunk]] > counts[i[chunk]]
        return np.where(swap, j[chunk], i[chunk]), np.where(swap, i[chunk], j[chunk])

    is_dense = (
        sum(
            np.bincount(orient_by_density(chunk)[0], minlength=size) for chunk in chunks
        )
        > size / 4
    )
    dense_rows = np.flatnonzero(is_dense)
    block = np.zeros((len(dense_rows), size))
    sparse_chunks = []
    for chunk in chunks:
        row, column = orient_by_density(chunk)
        value, in_block = (
            np.where(row == column, total[chunk] / 2, total[chunk]),
            is_dense[row],
        )
        np.add.at(
            block,
            (np.searchsorted(dense_rows, row[in_block]), column[in_block]),
            value[in_block],
        )
        sparse_chunks.append((row[~in_block], column[~in_block], value[~in_block]))

    def multiply(vector: np.ndarray) -> np.ndarray:
        product = np.einsum("i,ij", vector[dense_rows], block)
        product[dense_rows] += np.einsum("ij,j", block, vector)
        for row, column, value in sparse_chunks:
            product += np.bincount(row, value * vector.take(column), size)
            product += np.bincount(column, value * vector.take(row), size)
        return product

    return multiply


def _distributed_matvec(cells: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the symmetric matrix in ``cells`` by each vector without collecting the matrix."""
    size = vectors.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(vectors.shape)
        for batch in batches:
            i, j, total = (column.to_numpy() for column in batch.columns)
            for product, vector in zip(products, vectors):
                np.add.at(product, i, total * vector[j])
                np.add.at(product, j, total * vector[i] * (i != j))
        flat_indices = np.flatnonzero(products)
        yield pa.record_batch(
            {"place": flat_indices, "part": products.ravel()[flat_indices]}
        )

    partials = cells.select("i", "j", "total").mapInArrow(
        multiply_partition, "place long, part double"
    )
    return np.bincount(
        *_arrays(partials.groupBy("place").sum("part")), vectors.size
    ).reshape(-1, size)


def _make_block_multiplier(n_numeric: int, size: int) -> Callable:
    """Build a ``mapInArrow`` function that emits non-zero cross-product sums per block and group.

    Each unordered column pair is counted once. The function is self-contained, so executors do not
    need this package installed.
    """

    def iter_cells(
        numeric: np.ndarray, slots: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        i, j = np.triu_indices(n_numeric)
        yield i, j, (numeric @ numeric.T)[i, j]
        for slot in slots:
            j, inverse = np.unique(slot, return_inverse=True)
            for row, values in enumerate(numeric):
                yield np.full(len(j), row), j, np.bincount(inverse, values)
        for first, second in combinations_with_replacement(slots, 2):
            pairs, counts = np.unique(first * (size + 1) + second, return_counts=True)
            yield *np.divmod(pairs, size + 1), counts

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            n_values += batch.num_rows * batch.num_columns
            # Without slots there are few output cells, so buffering has no benefit.
            if n_values >= _VALUES_PER_BLOCK or size == n_numeric:
                yield pa.Table.from_batches(buffer)
                buffer, n_values = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            group_ids, *columns = (column.to_numpy() for column in block.columns)
            for key in np.unique(group_ids):
                row_indices = np.flatnonzero(group_ids == key)
                numeric = np.stack(
                    [column[row_indices] for column in columns[:n_numeric]]
                )
                slots = [
                    column[row_indices].astype("int64")
                    for column in columns[n_numeric:]
                ]
                i, j, total = map(np.concatenate, zip(*iter_cells(numeric, slots)))
                i, j = i.astype("int32"), j.astype("int32")
                products = {
                    "group": np.full(len(i), key, "int32"),
                    "i": i,
                    "j": j,
                    "total": total,
                }
                yield pa.record_batch(products).filter(
                    (i < size) & (j < size) & (total != 0)
                )

    return multiply_partition
