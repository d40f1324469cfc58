"""Test the transducer's token counts against SentencePiece."""

from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from latewing.llm import jobs
from latewing.llm.token_counts import count_tokens_per_text, count_tokens
from latewing.llm.transducer import TokenTransducer
from tests.comparing import get_physical_plan, rows
from tests.llm import made_up

FRAGMENTS = st.sampled_from(["the", "ing", "при", "  ", *" a=-\né▁0\r"])
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=80).map("".join)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return str(Path(tokenizer_dir, jobs.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def transducer(model_path):
    return TokenTransducer(Path(model_path).read_bytes())


def test_job_matches_sentencepiece_without_shuffle(spark, corpus_dir, texts, library):
    result = jobs.document_token_counts(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    counts = {doc_id: len(library.encode(text or "")) for doc_id, text in texts.items()}
    expected = [
        (i, len((texts[i] or "").encode()), n, n > 4096) for i, n in counts.items()
    ]
    assert rows(result) == sorted(expected)


@settings(deadline=None, database=None, max_examples=200)
@given(batch=st.lists(TEXTS, min_size=1, max_size=4), chunk_chars=st.integers(1, 40))
def test_counts_are_independent_of_chunk_boundaries(
    transducer, library, batch, chunk_chars
):
    expected = [len(library.encode(text)) for text in batch]
    assert count_tokens_per_text(transducer, batch, chunk_chars).tolist() == expected


def test_counts_long_runs_where_lookback_cannot_determine_state(transducer, library):
    runs = [prefix + unit * 700 for unit in ("ab", *" a=-*.") for prefix in ("", "x")]
    assert count_tokens_per_text(transducer, runs, 37).tolist() == [
        len(library.encode(run)) for run in runs
    ]


def test_full_vocabulary_matches_sentencepiece_after_cache_reset(transducer, library):
    pieces = [library.id_to_piece(index) for index in range(library.get_piece_size())]
    batch = ["".join(pieces[offset::400]) for offset in range(400)]
    transducer.forget()
    assert count_tokens_per_text(transducer, batch, 64).tolist() == [
        len(library.encode(t)) for t in batch
    ]


def test_handles_dirty_and_empty_input(spark, model_path):
    docs = made_up.make_dirty_documents(spark)
    result = count_tokens(docs, model_path).selectExpr("doc_id", "n_tokens > 0")
    assert rows(result) == rows(docs.selectExpr("doc_id", "text IS NOT NULL"))
    assert count_tokens(docs.limit(0), model_path).count() == 0
