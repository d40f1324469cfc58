"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Vectors and queries are range-partitioned and sorted together along each curve. A query's candidates
are the vectors in a window around its position; a neighbour that is far away on one curve is likely
to be close on another. The top candidates from each window are merged and ranked by exact distance.

The required window size depends on the data, from one or two blocks for vectors with low intrinsic
dimensionality to a fixed fraction of the corpus for pure noise. It is therefore calibrated by
running a brute-force search for a sample of the queries and choosing the smallest window that
meets the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.llm.hilbert import Curves
from latewing.operators.ranking import with_running_totals
from latewing.sources import storage
from latewing.sources.staging import shuffles_released, stage
from latewing.sources.tables import create_literal_df, write_table

logger = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Vectors and queries are compared within groups defined by these columns; ``lot`` is the salt.
_SEARCH_GROUP_KEYS = ["curve", "block", "lot"]

# Conservative error bound for squared distances from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11

# Approximate number of elements per matrix in a task.
_VALUES_PER_BATCH = 2**21

# A block is skewed if its query count exceeds the curve's total / (shuffle partitions * this value).
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HilbertSearch:
    """Configuration for the nearest neighbour search.

    Attributes:
        k: number of neighbours to return per query.
        recall: target fraction of the sampled queries' true neighbours that the windows must cover.
        n_curves: number of Hilbert curves; each requires another shuffle of the vectors.
        curves_at_once: number of curves searched per pass, which bounds disk usage.
        n_axes: number of dimensions in each curve's projection.
        fit_rows: maximum number of vectors, sampled by hash, used to fit the curves' grids.
        probe_queries: maximum number of queries, sampled by hash, used to calibrate the window.
        block_rows: minimum block size in consecutive vectors. Windows consist of whole blocks,
            and wider windows use larger blocks.
        lot_rows: maximum number of queries compared against a block at a time.
    """

    k: int = 10
    recall: float = 0.95
    n_curves: int = 12
    curves_at_once: int = 2
    n_axes: int = 12
    fit_rows: int = 4096
    probe_queries: int = 256
    block_rows: int = 512
    lot_rows: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: HilbertSearch = HilbertSearch()
) -> DataFrame:
    """Return approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. A query never matches the vector with its
    own id, and matches all others if there are fewer than ``k``. Ties are broken by the smaller id.

    Vectors are dropped if they are null or all zero, contain a null or non-finite value, or differ
    from the most common dimension. Rows with a null id are dropped, and the rest are deduplicated
    by id. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    width = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    has_width = F.size("vector") == width
    vectors = vectors.filter(has_width)
    staged_queries = stage(queries.filter(has_width))
    probe_ids, probes = _sample(
        staged_queries.rows, search.probe_queries, width, search.seed
    )
    if not len(probes):
        return create_literal_df(spark, [], _RESULT_SCHEMA)

    _, sample = _sample(vectors, search.fit_rows, width, search.seed)
    curves = Curves.fit(sample, search.n_curves, search.n_axes, search.seed)
    points = vectors.withColumn("is_query", F.lit(False)).union(
        staged_queries.rows.select("*", F.lit(True))
    )
    scratch_dir = storage.create_scratch_folder(spark)
    with shuffles_released(spark):
        # Sort only the ids, then attach the positions on all curves to the vectors in a single join.
        with storage.short_lived_scratch(spark):
            positions = _compute_curve_positions(points, curves)
            ground_truth = _brute_force_search(vectors, probe_ids, probes, search)
            radius = _estimate_window_radius(positions, ground_truth, search)
            indexed_df = write_table(
                points.join(positions, ["id", "is_query"]), scratch_dir, "placed"
            )
        logger.info(
            "Windows reach %d vectors to either side for recall %s",
            radius,
            search.recall,
        )
        top_k_dfs = []
        for start in range(0, search.n_curves, search.curves_at_once):
            curve_ids = range(search.n_curves)[start : start + search.curves_at_once]
            groups = _build_search_groups(
                indexed_df, curve_ids, radius, staged_queries.n_rows, search, width
            )
            search_partition = partial(_search_blocks, search=search, width=width)
            candidates = tasks.map_partitions(
                groups, search_partition, _CANDIDATE_SCHEMA
            )
            top_k_dfs.append(stage(_select_top_k(candidates, search.k)).rows)
    return _select_top_k(reduce(DataFrame.union, top_k_dfs), search.k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    # array_contains returns null on a miss if the array has a null, so those rows are dropped too.
    valid_df = df.filter("""
        NOT array_contains(embedding, float('nan'))
        AND array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')
        AND (array_min(embedding) < 0 OR array_max(embedding) > 0)
    """)
    return corpus.deduplicate_by_key(
        valid_df.selectExpr("bigint(vec_id) AS id", "embedding AS vector"), "id"
    )


def _sample(
    df: DataFrame, n: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n).toArrow()
    matrix = tasks.as_matrix(sample["vector"].combine_chunks(), max(width, 1))
    return sample["id"].to_numpy(), matrix.astype(np.float64)


def _compute_curve_positions(points: DataFrame, curves: Curves) -> DataFrame:
    """Compute ``places`` for each vector and query: the number of preceding vectors per curve."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keys = curves.keys(tasks.as_matrix(batch["vector"], len(curves.center)))
            row_idx, curve_idx = np.divmod(np.arange(keys.size), keys.shape[1])
            ids = {name: batch[name].take(row_idx) for name in ("id", "is_query")}
            yield {"curve": curve_idx, "key": keys.ravel(), **ids}

    schema = "curve bigint, key bigint, id bigint, is_query boolean"
    is_vector = (~F.col("is_query")).cast("int")
    # Sort queries before vectors with the same key, so windows cover the lowest-id duplicates.
    ranked_df = with_running_totals(
        tasks.map_partitions(points, add_keys, schema),
        order=["key", F.desc("is_query"), "id"],
        by=["curve"],
        n_vectors=is_vector,
    )
    position = F.col("n_vectors") - is_vector
    n_curves = len(curves.directions)
    positions = F.array(
        *(F.max(F.when(F.col("curve") == curve, position)) for curve in range(n_curves))
    )
    return stage(
        ranked_df.groupBy("id", "is_query").agg(positions.alias("places"))
    ).rows


def _brute_force_search(
    vectors: DataFrame, probe_ids: np.ndarray, probes: np.ndarray, search: HilbertSearch
) -> DataFrame:
    """Return the exact nearest neighbours for a small set of queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in filter(len, batches):
            block = tasks.as_matrix(batch["vector"], probes.shape[1])
            yield _nearest_in_block(
                probe_ids, probes, batch["id"].to_numpy(), block, search.k
            )

    return _select_top_k(
        tasks.map_partitions(vectors, search_partition, _CANDIDATE_SCHEMA), search.k
    )


def _estimate_window_radius(
    positions: DataFrame, ground_truth: DataFrame, search: HilbertSearch
) -> int:
    query_positions = positions.filter("is_query").selectExpr(
        "id AS query_id", "places AS origins"
    )
    vector_positions = positions.filter("NOT is_query").selectExpr(
        "id AS vec_id", "places"
    )
    min_gap = F.array_min(
        F.zip_with(
            "places", "origins", lambda vec_pos, query_pos: F.abs(vec_pos - query_pos)
        )
    )
    pairs = ground_truth.join(query_positions, "query_id").join(
        vector_positions, "vec_id"
    )
    radius = pairs.agg(F.ceil(F.percentile(min_gap, search.recall))).first()[0]
    return max(radius or 0, search.k + 1)


def _build_search_groups(
    indexed_df: DataFrame,
    curve_ids: range,
    radius: int,
    n_queries: int,
    search: HilbertSearch,
    width: int,
) -> DataFrame:
    """Group each block's vectors with the queries whose windows overlap it, vectors first.

    Any number of queries can share a position, so queries for skewed blocks are salted into
    buckets (``lot``). Only skewed blocks are replicated, once per bucket.
    """
    # Queries are replicated to every block in their window, so use larger blocks for wide windows.
    block_size = max(
        search.block_rows,
        min(radius // 2, _VALUES_PER_BATCH // (width + search.lot_rows)),
    )
    stack_args = ", ".join(f"{curve}, places[{curve}]" for curve in curve_ids)
    window = f"sequence(greatest(place - {radius}, 0) DIV {block_size}, (place + {radius}) DIV {block_size})"
    points = indexed_df.selectExpr(
        "*", f"stack({len(curve_ids)}, {stack_args}) AS (curve, place)"
    ).selectExpr(
        "*", f"explode(if(is_query, {window}, array(place DIV {block_size}))) AS block"
    )

    max_buckets = _BUCKETS_PER_TASK * int(
        indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max(
        block_size, n_queries * (2 * radius // block_size + 2) / max_buckets
    )
    queries_by_block = points.filter("is_query").groupBy("curve", "block")
    skewed_blocks = queries_by_block.agg(
        F.ceil(F.count("*") / bucket_size).alias("n_lots")
    ).filter("n_lots > 1")
    n_buckets = F.coalesce("n_lots", F.lit(1))
    query_salt = F.array(F.pmod(F.xxhash64("id"), n_buckets))
    all_salts = F.sequence(F.lit(0), n_buckets - 1)
    # Safe to broadcast: each curve has fewer than ``max_buckets`` blocks above the skew threshold.
    return (
        points.join(F.broadcast(skewed_blocks), ["curve", "block"], "left")
        .withColumn(
            "lot", F.explode(F.when(F.col("is_query"), query_salt).otherwise(all_salts))
        )
        .select(*_SEARCH_GROUP_KEYS, "is_query", "id", "vector")
        .repartition(*_SEARCH_GROUP_KEYS)
        .sortWithinPartitions(*_SEARCH_GROUP_KEYS, "is_query")
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], search: HilbertSearch, width: int
) -> Iterator[dict]:
    """Buffer each group's vectors, which sort first, then search them for each batch of queries."""

    def to_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rows["id"].to_numpy(), tasks.as_matrix(rows["vector"], width)

    for _, runs in groupby(_iter_group_runs(batches), itemgetter(0)):
        vector_batches = []
        for _, is_query, rows in runs:
            if not is_query:
                vector_batches.append(rows)
            elif vector_batches:
                block = to_arrays(pa.concat_batches(vector_batches))
                for offset in range(0, len(rows), search.lot_rows):
                    query_batch = to_arrays(rows.slice(offset, search.lot_rows))
                    yield _nearest_in_block(*query_batch, *block, search.k)


def _iter_group_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, bool, pa.RecordBatch]]:
    """Yield (group key, is_query, rows) for each run in a batch with the same key and flag."""
    for batch in filter(len, batches):
        keys = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_SEARCH_GROUP_KEYS, "is_query")
        ]
        for start, stop in pairwise([*tasks.run_starts(*keys), len(batch)]):
            *group_key, is_query = (values[start] for values in keys)
            yield group_key, is_query, batch.slice(start, stop - start)


def _nearest_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    block: np.ndarray,
    k: int,
) -> dict:
    """Select candidates using dot products, then return the top ``k`` by exact distance."""
    queries = queries.astype(np.float64)
    block = block.astype(np.float64)
    query_idx, vec_idx = _shortlist(queries, block, k + 1)
    is_not_self = query_ids[query_idx] != vec_ids[vec_idx]
    query_idx, vec_idx = query_idx[is_not_self], vec_idx[is_not_self]

    # Score in chunks: duplicate vectors tie, so every pair could be a candidate.
    scores = np.zeros(len(query_idx))
    chunk_size = max(1, _VALUES_PER_BATCH // block.shape[1])
    for chunk in (
        slice(offset, offset + chunk_size)
        for offset in range(0, len(query_idx), chunk_size)
    ):
        scores[chunk] = np.sqrt(
            np.square(block[vec_idx[chunk]] - queries[query_idx[chunk]]).sum(axis=1)
        )
    order = np.lexsort((vec_ids[vec_idx], scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": vec_ids[vec_idx[top_k]],
        "score": scores[top_k],
    }


def _shortlist(
    queries: np.ndarray, block: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return top-``k`` candidate (query, row) indices in query order, allowing for rounding error."""
    sq_norms = np.square(block).sum(axis=1)
    # Squared distance, omitting the query's own squared norm.
    approx_scores = sq_norms - 2 * queries @ block.T
    kth = min(k, len(block)) - 1
    cutoff = np.partition(approx_scores + _ROUNDING_TOLERANCE * sq_norms, kth, axis=1)[
        :, kth
    ]
    cutoff += 2 * _ROUNDING_TOLERANCE * np.square(queries).sum(axis=1)
    return np.nonzero(
        ~(approx_scores - _ROUNDING_TOLERANCE * sq_norms > cutoff[:, None])
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating pairs found on multiple curves.

    Spark also applies the rank limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k).distinct()
