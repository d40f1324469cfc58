"""Test Hilbert curve adjacency, and nearest-neighbour recall against brute-force search."""

import logging
from itertools import product

import numpy as np
import pytest

from latewing.llm import jobs
from latewing.llm.hilbert import hilbert_index
from latewing.llm.nearest_neighbours import (
    HilbertSearch,
    _build_search_groups,
    _nearest_in_block,
    nearest_neighbours,
)
from latewing.sources.tables import create_literal_df
from tests.comparing import rows
from tests.llm import made_up

SCHEMA = "vec_id bigint, embedding array<float>"
SMALL_BLOCK_SEARCH = HilbertSearch(curves_at_once=12, block_rows=32, lot_rows=16)


def recall(results, points, query_stride):
    """Validate each query's ranks and scores, then return recall@10."""
    hits = []
    assert sorted(set(results.query_id)) == list(range(0, len(points), query_stride))
    for query_id, group in results.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            group["rank"].tolist() == list(range(1, 11))
            and group.score.is_monotonic_increasing
        )
        assert group.score.tolist() == pytest.approx(distances[group.vec_id], rel=1e-14)
        hits += np.isin(
            group.vec_id, np.argsort(distances, kind="stable")[:10]
        ).tolist()
    return np.mean(hits)


def search_sampled_queries(spark, points):
    vectors = create_literal_df(spark, enumerate(points.tolist()), SCHEMA)
    queries = vectors.where("vec_id % 20 = 0")
    return nearest_neighbours(vectors, queries, SMALL_BLOCK_SEARCH).toPandas()


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_job_recall_on_sample_embeddings(spark, small_dir):
    records = sorted(
        made_up.read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in records])
    assert (
        recall(jobs.embedding_neighbours(spark, small_dir).toPandas(), points, 100)
        >= 0.9
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_recall_on_random_vectors_with_one_third_duplicates(spark):
    points = np.random.default_rng(0).normal(size=(3000, 64)).astype("float32")
    points[1::3] = points[1]
    assert recall(search_sampled_queries(spark, points), points, 20) >= 0.9


def test_low_rank_vectors_need_only_narrow_search_windows(spark, caplog, setting):
    # Use small Arrow batches so that most blocks span a batch boundary.
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 64))).astype("float32")
    with caplog.at_level(logging.INFO, "latewing"):
        assert recall(search_sampled_queries(spark, points), points, 20) >= 0.9
    [radius] = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("latewing")
    ]
    assert radius < 30


def test_only_skewed_block_is_replicated_and_its_queries_are_salted(spark):
    vectors = spark.range(3200).selectExpr(
        "id", "false AS is_query", "array(id) AS places"
    )
    queries = spark.range(900).selectExpr(
        "id", "true", "array(if(id < 300, 16, 5 * id - 1400))"
    )
    indexed = vectors.union(queries).selectExpr("*", "array(1F) AS vector")
    groups = _build_search_groups(
        indexed, range(1), 11, 900, SMALL_BLOCK_SEARCH, 1
    ).toPandas()
    query_rows = groups[groups.is_query]
    candidate_rows = groups[~groups.is_query]
    assert query_rows.groupby(["block", "lot"]).size().max() < 100
    assert (
        not query_rows.duplicated(["id", "block"]).any()
        and query_rows.id.nunique() == 900
    )
    replicas = candidate_rows.groupby("id").size()
    assert set(replicas[:32]) == {
        query_rows[query_rows.block == 0].lot.nunique()
    } and set(replicas[32:]) == {1}


def test_ranks_by_exact_distance_far_from_origin():
    ids = np.arange(200)
    points = 1e9 + np.random.default_rng(2).integers(0, 3, size=(200, 5)).astype(float)
    result = _nearest_in_block(ids[:20], points[:20], ids, points, k=10)
    distances = np.linalg.norm(points[:20, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert (
        result["vec_id"].reshape(20, 10) == np.argsort(distances, kind="stable")[:, :10]
    ).all()


def test_handles_dirty_and_empty_input(spark):
    valid = [(0, [1, 0]), (0, [1, 0]), (5, [1, 1]), (3, [1, -1]), (4, [4, 4])]
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
        [1, 2, 3],
    ]
    df = create_literal_df(
        spark, [*valid, *enumerate(invalid, 10), (None, [1, 0])], SCHEMA
    )
    vectors = made_up.with_conflicting_columns(df)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id >= 10"), SMALL_BLOCK_SEARCH
    )
    assert rows(result) == [(0, 1, 3, 1), (0, 2, 5, 1), (0, 3, 4, 5)]
    for subset in (vectors.limit(0), vectors.where("vec_id = 0")):
        empty_result = nearest_neighbours(subset, subset, SMALL_BLOCK_SEARCH)
        assert empty_result.dtypes == result.dtypes and empty_result.count() == 0
