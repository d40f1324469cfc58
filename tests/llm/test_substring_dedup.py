"""Test recompression invariants and compare substring deduplication with a brute-force window scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewing.llm import recompression
from latewing.llm.recompression import Words
from latewing.llm.substring_dedup import remove_repeated_passages
from tests.comparing import rows
from tests.llm import made_up
from tests.llm.made_up import generate_text

LETTERS = st.sampled_from("abcdefgh")


def brute_force_deduplicate(texts, window):
    first_doc_ids, deduplicated = {}, {}
    for doc_id in sorted(texts):
        words, removed_positions = made_up.split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(LETTERS), st.lists(LETTERS, min_size=13, max_size=13), st.lists(LETTERS)
)
def test_passage_interior_and_anchor_are_context_independent(prefix, passage, suffix):
    def parse(words, offset):
        parsed = Words.of(pa.array(["a b", " ".join(words)]))
        offset += 2
        symbols, starts = recompression.recompress(parsed)
        is_interior = (starts > offset) & (np.r_[starts[1:], len(parsed)] < offset + 13)
        anchors, first_windows, window_counts = recompression.select_anchors(parsed, 13)
        is_passage_anchor = (first_windows <= offset) & (
            offset < first_windows + window_counts
        )
        return symbols[is_interior].tolist(), anchors[is_passage_anchor].tolist()

    assert parse(prefix + passage + suffix, len(prefix)) == parse(passage, 0)


def test_sparse_anchors_cover_nearly_all_windows():
    anchors, _, window_counts = recompression.select_anchors(
        Words.of(pa.array([generate_text(1, 20_000)])), 13
    )
    assert len(anchors) < 0.3 * 20_000 and window_counts.sum() > 0.98 * 20_000


@pytest.mark.parametrize("window", [1, 8, 13, 50])
def test_dedup_matches_brute_force_on_runs_periodic_text_and_overlaps(spark, window):
    rng = random.Random(window)
    source = generate_text(7, 400).split()

    def sample_span():
        start = rng.randrange(400)
        length = rng.randint(window - 1, window + 3)
        return rng.choice(
            [
                source[start : start + length],
                rng.choices("ab", k=length),
                ["c"] * length,
            ]
        )

    texts = {
        rng.getrandbits(60)
        - 2**59: " ".join(sample_span() + sample_span() + sample_span())
        for _ in range(300)
    }
    actual = remove_repeated_passages(made_up.documents(spark, texts), window).collect()
    assert {row.doc_id: row.text.split() for row in actual} == brute_force_deduplicate(
        texts, window
    )
    assert all(row.n_removed == row.n_words - len(row.text.split()) for row in actual)


def test_preserves_whitespace_and_repeats_within_first_document(spark):
    passage = generate_text(4, 60)
    texts = {
        1: f"{passage}\n{passage}",
        2: f"  Title\n\n{passage}\nThe\tend.\n",
        3: generate_text(4, 12),
    }
    assert rows(remove_repeated_passages(made_up.documents(spark, texts))) == [
        (1, texts[1], 120, 0, []),
        (2, "  Title\n\nThe\tend.\n", 63, 60, [(1, 60)]),
        (3, texts[3], 12, 0, []),
    ]


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    counts = rows(remove_repeated_passages(docs), "doc_id", "n_words", "n_removed")
    assert counts == [(1, 80, 0), (2, 80, 80), (3, 80, 0), (4, 0, 0)]
    assert rows(remove_repeated_passages(docs.filter("doc_id = 4"))) == [
        (4, "", 0, 0, [])
    ]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
