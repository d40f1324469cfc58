"""Test quality filters against a Python reference, injected low-quality text and labelled data."""

import base64
import random
from collections import Counter

import pytest

from latewing.llm import corpus, jobs
from latewing.llm.compression_bands import (
    compression_bands,
    drop_rejected,
    evaluate_quality,
)
from tests.comparing import get_physical_plan, rows
from tests.llm import made_up
from tests.llm.made_up import generate_text


def compute_base_counts(text):
    words = made_up.split_words(text)
    lines = [line for line in (text or "").split("\n") if made_up.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_base_counts_match_python_reference(spark, corpus_dir, texts):
    result = jobs.document_quality(spark, corpus_dir)
    assert "hashpartitioning" not in get_physical_plan(result)
    actual = rows(result)
    assert {row[0]: row[1:7] for row in actual} == {
        i: compute_base_counts(t) for i, t in texts.items()
    }
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in actual)
    )


def test_rejects_low_quality_texts_with_expected_reasons(spark):
    noise = base64.b64encode(random.Random(0).randbytes(3000)).decode()
    blob = " ".join(noise[i : i + 40] for i in range(0, len(noise), 40))
    padded_text = " ".join(word + "=" * 60 for word in generate_text(5, 60).split())
    low_quality = {
        -1: (generate_text(1, 49), "too_short"),
        -2: (" ".join(3 * [generate_text(2, 200)]), "repeated_words"),
        -3: (
            " ".join(word + "!!!!!!" for word in generate_text(3, 330).split()),
            "repetitive",
        ),
        -4: (blob, "incompressible"),
        -5: (f"{blob[:2200]} {padded_text[:1900]}", "bad_chunks"),
    }
    clean = {seed: generate_text(seed, 550 + seed) for seed in range(100)} | {
        100: generate_text(100, 50)
    }
    docs = made_up.documents(
        spark, clean | {doc_id: text for doc_id, (text, _) in low_quality.items()}
    )
    rejected = rows(evaluate_quality(docs).filter("NOT kept"), "doc_id", "reason")
    assert dict(rejected) == {
        doc_id: reason for doc_id, (_, reason) in low_quality.items()
    }

    short_band, *_, long_band = compression_bands(docs).orderBy("band").collect()
    assert (
        short_band.lowest_ratio > 0.15
        and short_band.highest_ratio > long_band.highest_ratio
    )


def test_keeps_high_quality_and_rejects_most_low_quality_documents(spark, small_dir):
    labels = corpus.read(spark, small_dir, "labels")
    labelled = jobs.document_quality(spark, small_dir).join(labels, "doc_id")
    counts = Counter(rows(labelled.filter("n_words >= 50"), "quality", "kept"))
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, False] > 2 * counts[0, True]


# Synthetic data for the tests below. The low-quality texts share a length band with 20 clean texts.
CLEAN_TEXTS = {
    seed: generate_text(seed, 900)[: 4400 if seed < 20 else 1100] for seed in range(120)
}
LOW_QUALITY_TEXTS = {
    "repeated_words": " ".join(3 * [generate_text(200, 200)])[:4400],
    "repetitive": " ".join(word + "!" * 12 for word in generate_text(201, 300).split())[
        :4400
    ],
    "incompressible": base64.encodebytes(random.Random(0).randbytes(3300)).decode()[
        :4400
    ],
}


@pytest.mark.parametrize("reason", LOW_QUALITY_TEXTS)
@pytest.mark.parametrize("ending", ["", " page {}"], ids=["exact", "near"])
def test_keeps_clean_texts_when_a_third_of_rows_are_low_quality_duplicates(
    spark, reason, ending
):
    duplicates = {
        -n: LOW_QUALITY_TEXTS[reason] + ending.format(n) for n in range(1, 61)
    }
    docs = made_up.documents(spark, CLEAN_TEXTS | duplicates)
    rejected = rows(evaluate_quality(docs).filter("NOT kept"), "doc_id", "reason")
    assert dict(rejected) == dict.fromkeys(duplicates, reason)
    assert dict(rows(drop_rejected(docs), "doc_id", "text")) == CLEAN_TEXTS


def test_duplicates_and_base_rule_failures_do_not_affect_thresholds(spark):
    unspaced = {
        -n: generate_text(n, 900).replace(" ", "_")[:4400] for n in range(1, 61)
    }
    augmented = CLEAN_TEXTS | unspaced | dict.fromkeys(range(200, 260), CLEAN_TEXTS[0])
    before, after = (
        compression_bands(made_up.documents(spark, texts))
        for texts in (CLEAN_TEXTS, augmented)
    )
    assert rows(after) == rows(before)


@pytest.mark.parametrize("suffix", ["!!!", "{}"], ids=["below", "above"])
def test_keeps_clean_texts_despite_prose_like_near_duplicates(spark, suffix):
    # Synthetic text that compresses only slightly better or worse than the clean texts.
    rng = random.Random(0)
    text = " ".join(
        word + suffix.format(rng.randrange(1000))
        for word in generate_text(202, 900).split()
    )
    near_duplicates = {-n: f"{text[:4400]} page {n}" for n in range(1, 61)}
    filtered = drop_rejected(made_up.documents(spark, CLEAN_TEXTS | near_duplicates))
    assert dict(rows(filtered.filter("doc_id >= 0"), "doc_id", "text")) == CLEAN_TEXTS


def test_bands_adapt_to_multibyte_script(spark):
    devanagari = {ord("a") + n: 0x915 + n for n in range(26)}
    docs = made_up.documents(
        spark, {n: text.translate(devanagari) for n, text in CLEAN_TEXTS.items()}
    )
    assert drop_rejected(docs).count() == len(CLEAN_TEXTS)


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    assert rows(drop_rejected(docs)) == rows(docs.filter("text IS NOT NULL"))
    assert evaluate_quality(docs.limit(0)).count() == 0
