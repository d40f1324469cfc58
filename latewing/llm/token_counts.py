"""Compute exact token counts with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks, regardless of token boundaries. A chunk's state map gives
the exit state and emitted token count for each possible entry state. All chunks in a batch are
processed in lockstep, and a parallel prefix scan then composes their maps, so one huge text takes
no more sequential steps than many small ones. No shuffle is required.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.llm.transducer import END, START, TokenTransducer

# Workers clear their transition cache once it exceeds this size, to bound memory usage.
MAX_TRANSITIONS = 1_200_000

# This many preceding characters are almost always enough to determine a chunk's entry state.
_LOOKBACK = 24
_UNUSED = -1


def count_tokens(docs: DataFrame, model_path: str, chunk_chars: int = 256) -> DataFrame:
    """Return ``doc_id``, the UTF-8 text size ``n_bytes``, and ``n_tokens`` for each row.

    ``model_path`` is a local SentencePiece BPE model with byte fallback, which is broadcast to the
    executors. Counts match SentencePiece, excluding BOS and EOS tokens; special token strings are
    treated as ordinary text. ``chunk_chars`` affects only performance.

    Null or empty text has zero tokens. Rows are processed independently, so duplicates and null ids
    are preserved. Other columns are ignored; empty input returns an empty result.
    """
    model_bytes = Path(model_path).read_bytes()
    _get_transducer(model_bytes)
    # The broadcast is a single vocabulary file, so its size does not grow with the corpus.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        transducer = _get_transducer(broadcast_model.value)
        if transducer.n_transitions > MAX_TRANSITIONS:
            transducer.forget()
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": count_tokens_per_text(
                transducer, batch["text"].to_pylist(), chunk_chars
            ),
        }

    texts = docs.select(
        F.col("doc_id").cast("bigint"), corpus.text_or_empty().alias("text")
    )
    return tasks.map_texts(
        texts, count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def count_tokens_per_text(
    transducer: TokenTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    # Prepend the model's leading space and pad with at least one END to reset the state to START.
    offsets = tasks.lengths_to_offsets(
        np.array([(len(text) + 1) // chunk_chars + 1 for text in texts])
    )
    symbols = np.full(offsets[-1] * chunk_chars, END, np.uint16)
    for text, start in zip(texts, offsets * chunk_chars):
        if text:
            symbols[start : start + len(text) + 1] = transducer.symbols(" " + text)

    successors, counts = _state_maps(transducer, symbols.reshape(-1, chunk_chars))
    return np.diff(_scan(successors, counts)[offsets[1:] - 1], prepend=0)


@lru_cache(maxsize=1)
def _get_transducer(model: bytes) -> TokenTransducer:
    """Return a transducer cached per worker, so later tasks reuse its compiled transitions."""
    return TokenTransducer(model)


def _state_maps(
    transducer: TokenTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry state index and the token count, per chunk and entry state.

    Each chunk's first entry state is predicted from the preceding characters. Any other exit states
    of the previous chunk are then added until every exit state has a matching entry state.
    """
    entries, exits, counts = (np.zeros((len(chunks), 0), np.int64) for _ in range(3))
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -_LOOKBACK:]
    )
    chunk_ids = np.arange(len(chunks))
    states = np.r_[START, predicted_states]
    while len(chunk_ids):
        column = (entries[chunk_ids] != _UNUSED).sum(axis=1)
        if column.max() == entries.shape[1]:
            padding = np.full(len(chunks), _UNUSED)
            entries, exits, counts = (
                np.c_[table, padding] for table in (entries, exits, counts)
            )
        entries[chunk_ids, column] = states
        states, counts[chunk_ids, column] = transducer.run(states, chunks[chunk_ids])
        exits[chunk_ids, column] = states
        chunk_ids = (chunk_ids + 1) % len(chunks)
        is_new = (entries[chunk_ids] != states[:, None]).all(axis=1)
        chunk_ids = chunk_ids[is_new]
        states = states[is_new]

    next_entries = np.roll(entries, -1, axis=0)
    successors = [(next_entries == state[:, None]).argmax(axis=1) for state in exits.T]
    return np.stack(successors, axis=1), counts


def _scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk (Hillis and Steele, 1986).

    Each step of the prefix scan doubles the number of chunks that a state map covers.
    """
    stride = 1
    while stride < len(successors):
        mid_states = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], mid_states, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], mid_states, axis=1
        )
        stride *= 2
    return counts[:, 0]
