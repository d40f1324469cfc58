"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table row with its Hamming distances to a set of reference
fingerprints, the pivots. By the triangle inequality, two rows that differ by more than the distance
threshold on any pivot cannot match, so only pairs that pass every pivot filter are compared.

Pivot distances concentrate around 32, so they can prune pairs but cannot partition the corpus.
Fingerprints are instead bucketed by subsets of their bits (the ``cell`` column): given ``d + 1``
disjoint subsets, two fingerprints within distance ``d`` match on at least one. Oversized buckets
are split recursively on the bits that vary within them until every bucket is small. This preserves
all matches and prevents a large cluster of near-duplicates from ending up in a single task.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.llm.components import connected_components
from latewing.llm.spreading import salted_join
from latewing.sources.staging import stage

_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """Configuration for fingerprinting and matching. The last two settings affect only performance.

    Attributes:
        shingle_words: number of words per shingle; a shorter text forms a single shingle.
        max_distance: maximum Hamming distance between matching fingerprints.
        seed: seed for XXH64 shingle hashing and pivot generation.
        n_pivots: number of pivots, which is the width of the distance table.
        max_cell_rows: maximum number of fingerprints per bucket; larger buckets are split again.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    n_pivots: int = 32
    max_cell_rows: int = 1024

    def __post_init__(self):
        if self.max_cell_rows < 2**self.max_distance:
            raise ValueError(
                "Cells of up to 2^max_distance fingerprints cannot be divided."
            )


def compute_fingerprints(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, which is 0 for text with no words.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    before hashing.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        values = [
            _fingerprint(text.as_py(), settings)
            for text in batch["text"].cast(pa.binary())
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}

    df = docs.select(
        F.col("doc_id").cast("bigint"), corpus.text_or_empty().alias("text")
    )
    return tasks.map_texts(df, fingerprint_batch, "doc_id bigint, fingerprint bigint")


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. Null and empty texts
    have fingerprint 0 and are matched like any other. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored. Empty input produces an empty result.
    """
    fingerprints = stage(
        compute_fingerprints(corpus.deduplicate_by_key(docs), settings)
    ).rows
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    ).rows
    roots = connected_components(
        _find_edges(_assign_buckets(nodes, settings), settings)
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    clustered_df = salted_join(fingerprints, components, ["fingerprint"], "doc_id")
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    representatives = near_duplicate_groups(docs, settings).filter(
        "doc_id = component_id"
    )
    return corpus.deduplicate_by_key(docs).join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )


def _fingerprint(text: bytes, settings: SimHash) -> int:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _assign_buckets(nodes: DataFrame, settings: SimHash) -> DataFrame:
    """Replicate fingerprints into small buckets so that every matching pair shares at least one."""
    n_bands = settings.max_distance + 1
    pending_df = nodes.withColumns(
        {"cell": F.lit(0), "masks": _split_bit_mask("-1L", n_bands)}
    )
    completed_dfs = []
    while True:
        bucketed_df = pending_df.select(
            "*", F.posexplode("masks").alias("part", "mask")
        ).selectExpr(
            "xxhash64(cell, part, fingerprint & mask) AS cell", "node", "fingerprint"
        )
        oversized_buckets = stage(
            bucketed_df.groupBy("cell")
            .agg(
                F.count("*").alias("n"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(F.col("n") > settings.max_cell_rows)
            .select("cell", _split_bit_mask("varying", n_bands).alias("masks"))
        )
        if not oversized_buckets.n_rows:
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        flagged_df = stage(
            salted_join(bucketed_df, oversized_buckets.rows, ["cell"], "node", "left")
        ).rows
        completed_dfs.append(flagged_df.filter("masks IS NULL").drop("masks"))
        pending_df = flagged_df.filter("masks IS NOT NULL")


def _split_bit_mask(mask_expr: str, n_bands: int) -> Column:
    """Split the set bits of the SQL expression ``mask_expr`` round-robin into ``n_bands`` masks."""
    return F.expr(f"""
        transform(sequence(0, {n_bands - 1}), part -> aggregate(
            filter(sequence(0, 63),
                   i -> bit_count(shiftrightunsigned({mask_expr}, i)) % {n_bands} = part),
            0L, (mask, i) -> mask | ({mask_expr} & shiftleft(1L, i))))
    """)


def _find_edges(bucketed_df: DataFrame, settings: SimHash) -> DataFrame:
    rng = random.Random(settings.seed)
    pivots = [rng.getrandbits(63) for _ in range(settings.n_pivots)]
    distance_exprs = [f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in pivots]
    distances_df = (
        bucketed_df.repartition("cell")
        .sortWithinPartitions("cell", F.expr(distance_exprs[0]))
        .withColumn("distances", F.expr(f"array({', '.join(distance_exprs)})"))
    )
    return tasks.map_partitions(
        distances_df, partial(_scan_buckets, settings=settings), "a bigint, b bigint"
    )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], settings: SimHash
) -> Iterator[dict]:
    """Find matching pairs within each bucket and emit only the edges of a spanning forest.

    Buckets are sorted by distance to the first pivot, so the scan for a row stops once the
    difference on that pivot exceeds ``max_distance``.
    """
    max_distance = settings.max_distance
    for batch in tasks.rebatch_by_key(batches, "cell"):
        bucket_ids = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        pivot_dists = tasks.as_matrix(batch["distances"], settings.n_pivots)
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(batch))
        for offset in count(1):
            left = left[left + offset < len(batch)]
            in_range = (
                pivot_dists[left + offset, 0] - pivot_dists[left, 0] <= max_distance
            )
            left = left[in_range & (bucket_ids[left + offset] == bucket_ids[left])]
            if not len(left):
                break
            candidates = left[
                np.abs(pivot_dists[left + offset] - pivot_dists[left]).max(axis=1)
                <= max_distance
            ]
            distances = np.bitwise_count(
                fingerprints[candidates + offset] ^ fingerprints[candidates]
            )
            matches = candidates[distances <= max_distance]
            roots = _union_sets(roots, node_idx[matches], node_idx[matches + offset])
        is_child = roots != np.arange(len(nodes))
        yield {"a": nodes[is_child], "b": nodes[roots[is_child]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every node points to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
