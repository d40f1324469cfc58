"""Test SimHash grouping and connected components against brute-force implementations."""

import random

import numpy as np
import pytest
import xxhash

from latewing.llm import jobs, simhash
from latewing.llm.components import connected_components
from latewing.llm.simhash import SimHash
from latewing.sources.tables import create_literal_df
from tests.comparing import rows
from tests.llm import made_up


def fingerprint(text):
    words = made_up.split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return fingerprints, label_connected_components(fingerprints, edges)


def test_fingerprints_and_groups_match_brute_force(spark, corpus_dir, texts):
    fingerprints, components = groups(texts)
    expected = sorted((i, f"{fingerprints[i]:016x}", components[i]) for i in texts)
    assert rows(jobs.near_duplicate_groups(spark, corpus_dir)) == expected


def test_splitting_oversized_cells_preserves_components(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(3)
    original = made_up.generate_text(3, 120).split()
    variants = (
        [w if rng.random() > 0.02 else f"typo{n}" for w in original] for n in range(500)
    )
    texts = dict(enumerate(map(" ".join, variants)))
    _, components = groups(texts)
    assert 50 < len(set(components.values())) < 400
    docs = made_up.documents(spark, texts)
    result = simhash.near_duplicate_groups(docs, SimHash(max_cell_rows=40))
    assert dict(rows(result, "doc_id", "component_id")) == components


def test_connected_components_with_chain_hub_and_cycles(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((n, 900) for n in range(100, 400))]
    edges += [(70, 70), (81, 80), (80, 81)]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    assert rows(result) == sorted(pair for pair in labels.items() if pair[0] != pair[1])


def test_rejects_max_cell_rows_too_small_to_split():
    with pytest.raises(ValueError, match="cannot be divided"):
        SimHash(max_cell_rows=4)


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "fingerprint") == [
        (1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
