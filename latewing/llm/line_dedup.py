"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licenses.

Only line hashes are sorted. The result is one compressed bitmap per document, small enough to store
and apply to the text later. The range partitioning key also includes the document id and line
position, so a very common line is spread across many tasks instead of causing skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.llm.spreading import with_group_aggregates
from latewing.sources.staging import stage

_HASH_BYTES = 16
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and a ``keep`` bitmap for each ``doc_id``.

    The bitmap has one bit per line and is compressed with zstandard. Lines are split on line feeds
    and compared after trimming ASCII whitespace and lowercasing A-Z. A line with at least
    ``min_chars`` characters after trimming is kept only in the document with the smallest id that
    contains it. Duplicates within that document are preserved.

    Null or empty text counts as one empty line. Rows are deduplicated by id, and null ids are
    dropped. Other columns are ignored. Empty input produces empty output.
    """
    return _compute_keep_bitmaps(corpus.deduplicate_by_key(docs), min_chars)


def line_dedup_report(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return the output of ``compute_keep_bitmaps`` with each document's deduplicated ``text``."""
    return _with_kept_text(docs, min_chars).drop("row")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, leaving other columns unchanged."""
    deduped = _with_kept_text(docs, min_chars)
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_kept_text(docs: DataFrame, min_chars: int) -> DataFrame:
    docs = corpus.deduplicate_by_key(docs)
    keyed_rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    kept_text = F.arrow_udf(_apply_bitmaps, "string")(
        corpus.text_or_empty("row.text"), "keep"
    )
    return keyed_rows.join(_compute_keep_bitmaps(docs, min_chars), "doc_id").withColumn(
        "text", kept_text
    )


def _compute_keep_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = F.split(corpus.text_or_empty(), "\n")
    stripped = F.transform(lines, lambda line: F.btrim(line, F.lit(corpus.WHITE_SPACE)))
    hashes = F.transform(stripped, lambda line: _line_hash(line, min_chars))
    hashed = stage(
        docs.select(F.col("doc_id").cast("bigint"), hashes.alias("hashes"))
    ).rows
    occurrences = hashed.select(
        "doc_id", F.posexplode("hashes").alias("position", "hash")
    ).dropna()

    dropped = _find_duplicate_lines(occurrences).groupBy("doc_id")
    return (
        hashed.select("doc_id", F.size("hashes").cast("bigint").alias("n_lines"))
        .join(
            dropped.agg(F.collect_list("position").alias("dropped")), "doc_id", "left"
        )
        .withColumn("dropped", F.coalesce("dropped", F.array()))
        .select(
            "doc_id",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.arrow_udf(_make_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
        )
    )


def _line_hash(line: Column, min_chars: int) -> Column:
    """Hash a line ignoring ASCII case, or return null if it is too short to deduplicate."""
    # ``lower`` is much faster than ``translate``, but it also lowercases non-ASCII letters.
    key = F.when(F.char_length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, _CAPITALS, _CAPITALS.lower())
    )
    digest = F.substring(F.unhex(F.sha2(key, 256)), 1, _HASH_BYTES)
    return F.when(F.char_length(line) >= min_chars, digest)


def _find_duplicate_lines(occurrences: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``position`` for lines whose hash also occurs under a smaller id."""
    sort_keys = ["hash", "doc_id", "position"]
    ordered = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled, so materialize the scan result before reading it twice.
    scanned = stage(
        tasks.map_partitions(
            ordered,
            _scan_sorted_hashes,
            "doc_id bigint, position int, edge_hash binary",
        )
    ).rows
    boundary_rows = scanned.filter("edge_hash IS NOT NULL")
    with_first_doc = with_group_aggregates(
        boundary_rows, ["edge_hash"], "doc_id", first=F.min("doc_id")
    )
    duplicates = [
        scanned.filter("edge_hash IS NULL"),
        with_first_doc.filter("doc_id > first"),
    ]
    return DataFrame.union(*(df.select("doc_id", "position") for df in duplicates))


def _scan_sorted_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Emit the duplicate lines in each sorted batch, skipping the first document of each hash.

    A batch's first and last hashes may continue in an adjacent batch or partition. Their first
    documents are also emitted, with ``edge_hash`` set, to be resolved in a small second pass.
    """
    for batch in filter(len, batches):
        hash_halves = tasks.as_bytes(batch["hash"])[0].view(np.uint64).reshape(-1, 2)
        doc_ids = batch["doc_id"].to_numpy()
        starts = tasks.run_starts(*hash_halves.T)
        run_start = np.repeat(starts, np.diff(starts, append=len(batch)))
        is_duplicate = doc_ids != doc_ids[run_start]
        indices = np.flatnonzero(
            is_duplicate | (run_start == 0) | (run_start == starts[-1])
        )
        yield {
            "doc_id": doc_ids[indices],
            "position": batch["position"].take(indices),
            "edge_hash": batch["hash"].take(
                pa.array(indices, mask=is_duplicate[indices])
            ),
        }


def _make_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    bitmaps = []
    for length, positions in zip(n_lines.to_pylist(), dropped.to_pylist(), strict=True):
        keep_mask = np.ones(length, dtype=bool)
        keep_mask[positions] = False
        bitmaps.append(compressor.compress(np.packbits(keep_mask).tobytes()))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()

    def filter_lines(text: pa.Scalar, bitmap: bytes) -> bytes:
        keep_mask = np.unpackbits(
            np.frombuffer(decompressor.decompress(bitmap), np.uint8)
        )
        return b"\n".join(compress(text.as_py().split(b"\n"), keep_mask.tolist()))

    return pa.array(
        map(filter_lines, texts.cast(pa.binary()), bitmaps.to_pylist()), pa.string()
    )
