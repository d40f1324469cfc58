"""Pack documents into training sequences with balanced compute cost and minimal padding.

Attention does not cross document boundaries, so a piece of ``n`` tokens costs about
``a * n + b * n^2``. Two full sequences can therefore differ widely in cost, and the slowest one
determines the batch time. To balance the load, pieces are assigned longest first, each to the
lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned by id into shards of a few megabytes, which are packed in parallel.
Each shard is a representative sample of the corpus, so sequence costs are similar across shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.llm.token_ids import Encoder, shared_encoder
from latewing.operators.lookup import join_lookup
from latewing.operators.ranking import with_rank
from latewing.sources.staging import stage

_PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, cost double, token_ids binary"
)
_ID_BYTES = 4

# Estimated per-row overhead, so that shards of empty texts are also bounded in size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing and its cost model.

    Attributes:
        max_tokens: maximum number of tokens per sequence.
        end_id: id of the end-of-document token appended to every document.
        linear_cost: cost per token in the dense layers.
        quadratic_cost: cost per token pair in attention. The default assumes a hidden size of
            1,024, where attention matches the remaining cost at six times that many tokens.
        shard_bytes: approximate amount of text per shard, in bytes.
    """

    max_tokens: int = 2048
    end_id: int = 1
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 6144
    shard_bytes: int = 4 * 1024**2

    def cost(self, length):
        """Estimate the compute cost for a piece length or an array of lengths."""
        return self.linear_cost * length + self.quadratic_cost * length * length


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` stores the tokens as
    little-endian 32-bit integers. Every token belongs to exactly one piece, and each shard leaves
    less than one sequence of unused capacity. ``tokenizer_path`` is a local ``tokenizers`` JSON
    file that is broadcast to the executors. The result is independent of input partitioning and
    row order.

    Every row is packed. Rows with duplicate ids, such as those produced by dataset mixing, are
    distinguished by ``copy``, and null ids are preserved. Null or empty text produces only the end
    token. Other columns are ignored. Empty input produces an empty result.
    """
    sharded_df = _assign_shards(docs, config.shard_bytes)
    # The broadcast is a single vocabulary file, so its size is independent of the corpus.
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, shard_rows in groupby(_rows(batches), itemgetter(0)):
            next_sequence_id = shard << 32
            for batch in _iter_shard_batches(shard_rows, 2 * config.shard_bytes):
                pieces = _pack_batch(
                    batch,
                    shared_encoder(tokenizer_json.value),
                    config,
                    next_sequence_id,
                )
                next_sequence_id = pieces["sequence_id"].max() + 1
                yield pieces

    return tasks.map_partitions(sharded_df, pack_shards, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``token_ids``, ``n_tokens``, ``piece_lengths`` and ``cost``.

    Token ids are padded to ``max_tokens`` unless the token count is already a power of two.
    """
    n_tokens = F.col("n_tokens")
    parts = F.col("parts")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(max_tokens - n_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    token_ids = F.aggregate(
        parts["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "length", "token_ids"))
            ).alias("parts"),
            F.sum("length").alias("n_tokens"),
            F.sum("cost").alias("cost"),
        )
        .withColumns(
            {
                "piece_lengths": parts["length"],
                "token_ids": F.concat(token_ids, padding),
            }
        )
        .drop("parts")
    )


def balance_sequences(
    lengths: Sequence[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Pack documents into the minimum number of sequences, balancing their cost.

    Returns a (document, start, length, sequence, offset) tuple per piece. A piece that does not fit
    in any sequence is split to fill the one with the most free space, and the remainder is requeued.
    """
    n_sequences = math.ceil(sum(lengths) / config.max_tokens)
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Pieces are processed longest first, so a sequence that fits this piece fits any later one.
    fill_heap = [(0, 0.0, seq_idx) for seq_idx in range(n_sequences)]
    cost_heap = []
    pieces = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        required_tokens = -neg_length
        while fill_heap and fill_heap[0][0] + required_tokens <= config.max_tokens:
            used_tokens, cost, seq_idx = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, used_tokens, seq_idx))
        if cost_heap:
            cost, used_tokens, seq_idx = heapq.heappop(cost_heap)
        else:
            used_tokens, cost, seq_idx = heapq.heappop(fill_heap)
        length = min(required_tokens, config.max_tokens - used_tokens)
        if length < required_tokens:
            heapq.heappush(pending, (length - required_tokens, doc_idx, start + length))
        pieces.append((doc_idx, start, length, seq_idx, used_tokens))
        heapq.heappush(
            fill_heap, (used_tokens + length, cost + config.cost(length), seq_idx)
        )
    return pieces


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each row a ``shard``, then partition by it and sort within partitions.

    Rows with the same id normally share a shard and are numbered during packing. If an id's
    duplicates exceed the shard size, they are assigned a ``copy`` number here and distributed
    round-robin across shards.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), corpus.text_or_empty().alias("text")
    )
    df = df.withColumn("identity", F.coalesce("doc_id", F.xxhash64("text")))
    row_bytes = F.octet_length("text").cast("bigint") + _ROW_BYTES
    size_aggs = F.sum(row_bytes).alias("n_bytes"), (
        F.sum(row_bytes) - F.max(row_bytes)
    ).alias("repeated")
    key_sizes = stage(df.groupBy("identity").agg(*size_aggs)).rows
    n_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("n_bytes"), F.max("repeated")
    ).first()

    numbered_df = df.withColumn("copy", F.lit(None).cast("bigint"))
    if (max_duplicate_bytes or 0) > shard_bytes:
        skewed_keys = stage(key_sizes.filter(F.col("repeated") > shard_bytes))
        flagged_df = join_lookup(
            numbered_df, skewed_keys, on=["identity"], take=["repeated"]
        )
        # The last key only spreads identical rows across partitions; it cannot affect the result.
        sort_keys = {
            "content": F.xxhash64("text"),
            "arrival": F.monotonically_increasing_id(),
        }
        skewed_df = flagged_df.filter("repeated IS NOT NULL").withColumns(sort_keys)
        ranked_df = with_rank(skewed_df, list(sort_keys), "rank", by=["identity"])
        copies = ranked_df.withColumn("copy", F.col("rank") - 1).select(
            flagged_df.columns
        )
        numbered_df = flagged_df.filter("repeated IS NULL").union(copies)

    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard = F.pmod(F.hash("identity") + F.zeroifnull("copy"), F.lit(n_shards)).cast(
        "int"
    )
    return (
        numbered_df.select(shard.alias("shard"), "doc_id", "copy", "text")
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", "doc_id", "copy", "text")
    )


def _rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int | None, int | None, bytes]]:
    for batch in batches:
        key_columns = (batch[name].to_pylist() for name in ("shard", "doc_id", "copy"))
        texts = (text.as_py() for text in batch["text"].cast(pa.binary()))
        yield from zip(*key_columns, texts, strict=True)


def _iter_shard_batches(
    rows: Iterator[tuple], max_bytes: int
) -> Iterator[list[tuple[int | None, int, bytes]]]:
    """Yield a shard's (id, copy, text) rows as one batch, splitting only oversized shards."""
    batch, n_bytes = [], 0
    for doc_id, copies in groupby(rows, itemgetter(1)):
        for copy_idx, (_, _, copy, text) in enumerate(copies):
            if n_bytes >= max_bytes:
                yield batch
                batch, n_bytes = [], 0
            batch.append((doc_id, copy_idx if copy is None else copy, text))
            n_bytes += len(text) + _ROW_BYTES
    yield batch


def _pack_batch(
    batch: list[tuple], encoder: Encoder, config: PackingConfig, first_sequence_id: int
) -> dict:
    doc_ids, copies, texts = zip(*batch, strict=True)
    token_ids, bounds = encoder.encode(pa.array(texts, pa.large_binary()))
    token_ids = np.insert(token_ids, bounds[1:], config.end_id)
    bounds = bounds + np.arange(len(bounds))
    doc_tokens = np.diff(bounds)
    pieces = sorted(balance_sequences(doc_tokens.tolist(), config))
    doc_idx, start, length, seq_idx, offset = np.array(pieces).T
    token_bytes = token_ids.astype("<u4", copy=False).view(np.uint8)
    return {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
        "copy": np.array(copies)[doc_idx],
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": first_sequence_id + seq_idx,
        "offset": offset,
        "cost": config.cost(length.astype(float)),
        "token_ids": tasks.from_bytes(
            token_bytes, _ID_BYTES * tasks.lengths_to_offsets(length)
        ),
    }
