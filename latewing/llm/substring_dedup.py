"""Deduplicate substrings across documents using recompression, keeping the earliest document's copy.

The algorithm makes three passes over the texts and shuffles only hashes and positions between them:

1. Filter. Identical windows share an anchor, a sequence of their top-level symbols, so all windows
   whose anchor occurs once in the corpus are unique. This rules out most of any corpus.
2. Verify. Each remaining candidate window is compressed to a single hash, and each hash is assigned
   to the document with the lowest id that contains it.
3. Remove. A window that is neither unique nor assigned to its document is a duplicate.

Both shuffles are plain aggregations that return only the sole or first document for a hash. Even a
passage in a third of all documents yields one row per task, and no pairwise comparison is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, recompression, tasks
from latewing.llm.recompression import Words
from latewing.sources.staging import shuffles_released, stage

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, length: bigint>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and the
    ``removed`` spans, measured in words. Words are removed along with their trailing whitespace.
    Duplicates are detected on the original input, and passages repeated only within one document
    are kept. Two windows are considered equal if their 128-bit hashes match.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by
    id. Other columns are ignored; empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = corpus.deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), corpus.text_or_empty().alias("text")
    )
    with shuffles_released(docs.sparkSession):
        annotated = texts.join(
            stage(_find_unique_windows(texts, window)).rows, "doc_id", "left"
        )
        verified = annotated.join(
            stage(_find_first_occurrences(annotated, window)).rows, "doc_id", "left"
        )
    return tasks.map_texts(
        verified, partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )


def _find_unique_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's window runs with a unique anchor, encoded as start * window + count."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        hashes, starts, n_windows = recompression.select_anchors(words, window)
        doc_ids, positions = _locate(batch, words, starts)
        encoded_runs = positions * window + n_windows
        return {
            "anchor": hashes.view(np.int64),
            "doc_id": doc_ids,
            "series": encoded_runs,
        }

    return (
        tasks.map_texts(
            texts, extract_anchors, "anchor bigint, doc_id bigint, series bigint"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("series").alias("own"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("own").alias("cleared"))
    )


def _find_first_occurrences(annotated: DataFrame, window: int) -> DataFrame:
    """Return, per document, one position for each candidate window not found under a lower id."""

    def hash_candidates(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        candidates = _find_candidate_windows(batch, words, window)
        high, low = recompression.hash_windows(words, candidates, window)
        doc_ids, positions = _locate(batch, words, candidates)
        return {
            "high": high.view(np.int64),
            "low": low.view(np.int64),
            "doc_id": doc_ids,
            "at": positions,
        }

    schema = "high bigint, low bigint, doc_id bigint, at bigint"
    return (
        tasks.map_texts(annotated, hash_candidates, schema)
        .groupBy("high", "low")
        .agg(F.min_by("at", "doc_id").alias("own"), F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("own").alias("awarded"))
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> dict:
    words = Words.of(batch["text"])
    candidates = _find_candidate_windows(batch, words, window)
    hashes, _ = recompression.hash_windows(words, candidates, window)
    doc_window_keys = recompression.combine_hashes(
        hashes, words.owner[candidates].astype(np.uint64)
    )
    doc_starts, positions = _unpack(batch["awarded"], words)
    retained_keys = doc_window_keys[np.searchsorted(candidates, doc_starts + positions)]
    duplicates = candidates[
        ~pc.is_in(doc_window_keys, pa.array(retained_keys)).to_numpy(
            zero_copy_only=False
        )
    ]

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    coverage_deltas[duplicates] += 1
    coverage_deltas[duplicates + window] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    starts = tasks.run_starts(is_removed, words.owner)
    starts, lengths = (
        a[is_removed[starts]] for a in (starts, np.diff(starts, append=len(words)))
    )
    _, starts_in_doc = _locate(batch, words, starts)
    spans = pa.StructArray.from_arrays([starts_in_doc, lengths], ["start", "length"])
    span_offsets = np.searchsorted(starts, words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "text": _without_spans(words, starts, lengths, span_offsets),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(tasks.lengths_to_offsets(lengths)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


def _without_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    span_ends = np.append(words.starts, len(words.data))[starts + lengths]
    n_bytes = (
        np.minimum(span_ends, words.offsets[words.owner[starts] + 1])
        - words.starts[starts]
    )
    data = np.delete(words.data, tasks.concat_ranges(words.starts[starts], n_bytes))
    offsets = words.offsets - tasks.lengths_to_offsets(n_bytes)[span_offsets]
    return tasks.from_bytes(data, offsets).cast(pa.string())


def _find_candidate_windows(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return the starting word index of each window not ruled out by a unique anchor."""
    doc_starts, encoded_runs = _unpack(batch["cleared"], words)
    is_candidate = words.opens_window(window)
    is_candidate[
        tasks.concat_ranges(doc_starts + encoded_runs // window, encoded_runs % window)
    ] = False
    return np.flatnonzero(is_candidate)


def _unpack(lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document lists into parallel arrays of document start indices and values."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], sizes), lists.flatten().to_numpy()


def _locate(
    batch: pa.RecordBatch, words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map batch-level word indices to document ids and positions within those documents."""
    doc_indices = words.owner[indices]
    return batch["doc_id"].to_numpy()[doc_indices], indices - words.bounds[doc_indices]
