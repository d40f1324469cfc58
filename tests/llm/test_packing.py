"""Test sequence packing for token round trips against the tokenizer and for cost balancing."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latewing.llm import jobs
from latewing.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_sequences,
    pack_documents,
)
from latewing.llm.token_ids import shared_encoder
from tests.comparing import rows
from tests.llm import made_up

FRAGMENTS = st.sampled_from([*"aé7.  \n\xa0\u2029", "'s", "<|endoftext|>"])
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=40).map("".join)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return str(Path(tokenizer_dir, jobs.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=200)
@given(batch=st.lists(TEXTS, min_size=1, max_size=5))
def test_distinct_word_encoding_matches_full_text_encoding(path, encode, batch):
    ids, offsets = shared_encoder(Path(path).read_text("utf-8")).encode(pa.array(batch))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, batch)
    )


def test_other_tokenizer_type_falls_back_to_full_text_encoding(tokenizer_dir):
    definition = Path(tokenizer_dir, "word_bpe_49k.json").read_text("utf-8")
    text = "Two  WORDS"
    ids, _ = shared_encoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


def test_packs_each_token_exactly_once_into_fewest_sequences(
    spark, corpus_dir, texts, encode
):
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.length and piece.ids_crc32 == zlib.crc32(
            tokens[piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        max(seq_lengths.values()) == 2048
        and 2048 * len(seq_lengths) - sum(seq_lengths.values()) < 2048
    )


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    assignments = balance_sequences(
        [6, 4, 3, 2], PackingConfig(max_tokens=10, linear_cost=0, quadratic_cost=1)
    )
    assert assignments == [
        (0, 0, 6, 0, 0),
        (1, 0, 4, 1, 0),
        (2, 0, 3, 1, 4),
        (3, 0, 2, 1, 7),
    ]


def test_balances_cost_better_than_sequential_packing():
    rng, config = random.Random(0), PackingConfig()
    lengths = [rng.randint(20, 700) for _ in range(3000)]
    _, _, piece_lengths, sequence_ids, _ = np.array(
        balance_sequences(lengths, config)
    ).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, config.cost(piece_lengths)).std()
        < sequential_costs.std() / 3
    )


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark, path):
    docs = made_up.documents(
        spark, {seed: made_up.generate_text(seed, seed) for seed in range(60)}
    )
    config = PackingConfig(max_tokens=64, shard_bytes=2000)
    pieces = pack_documents(docs, path, config)
    assert rows(pieces) == rows(pack_documents(docs.repartition(7), path, config))

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 64, pad_id=9).collect()
    }
    for piece in pieces.collect():
        assert sequences[piece.sequence_id].token_ids.startswith(
            piece.token_ids, 4 * piece.offset
        )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [9] * (64 - row.n_tokens)
        assert np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist() == padding


def test_shard_with_many_duplicates_is_packed_in_batches(spark, path):
    docs = made_up.documents(spark, [(1, "one two three")] * 300)
    pieces = pack_documents(docs, path, PackingConfig(max_tokens=8, shard_bytes=1000))
    assert rows(pieces, "copy", "length") == [(copy, 4) for copy in range(300)]
    assert len(set(rows(pieces, "sequence_id", "offset"))) == 300


def test_handles_dirty_and_empty_input(spark, path):
    docs = made_up.make_dirty_documents(spark)
    first_pieces = rows(pack_documents(docs, path).where("start = 0"), "doc_id", "copy")
    assert first_pieces == [(None, 0), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (4, 0)]
    assert pack_documents(docs.limit(0), path).count() == 0


def test_hot_doc_id_is_distributed_across_shards(spark, path):
    text_expr = "if(id < 1000, concat('again ', id % 2), concat('once ', id)) AS text"
    docs = spark.range(3000).selectExpr("if(id < 1000, 7, id) AS doc_id", text_expr)
    config = PackingConfig(shard_bytes=20_000)
    pieces, repartitioned_pieces = (
        pack_documents(docs.repartition(n), path, config) for n in (1, 5)
    )
    assert sorted(pieces.collect()) == sorted(repartitioned_pieces.collect())

    first_pieces = pieces.where("start = 0").toPandas()
    hot_key_pieces = first_pieces[first_pieces.doc_id == 7]
    assert len(first_pieces) == 3000 and sorted(hot_key_pieces["copy"]) == list(
        range(1000)
    )
    assert (hot_key_pieces.sequence_id // 2**32).value_counts().max() < 100
