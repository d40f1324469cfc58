"""Jobs that run each operator on a full table in a data directory and return a compact report.

Texts and token ids are reduced to digests so that two runs or two systems can be compared row by
row. Call the operators directly to get the full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import (
    compression_bands,
    corpus,
    line_dedup,
    mixing,
    nearest_neighbours,
    packing,
    reply_trees,
    simhash,
    substring_dedup,
    tasks,
    token_counts,
    toxicity,
)
from latewing.llm.chat_template import ChatTemplate

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

_CONVERSATION_DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string,"
    " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_DIGEST_BATCH_SIZE = 10_000


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratio and quality filter result."""
    return compression_bands.evaluate_quality(corpus.read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; report each document's removed word count and a digest of the rest."""
    deduped = substring_dedup.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(corpus.words(F.col("text")), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines; report each document's dropped line count and a digest of the rest."""
    deduped = line_dedup.line_dedup_report(corpus.read(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document with source weights 1, 2, 3, 1, ..."""
    docs = corpus.read(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.selectExpr("* EXCEPT (copies)", "copies * size AS taken", "copies")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    model_path = corpus.tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        corpus.read(spark, data_dir, "documents"), model_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours.nearest_neighbours(vectors, queries)


def toxic_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag ``toxic`` documents using a classifier chain that predicts spam first.

    The labels support only these two categories; documents labelled low quality count as spam.
    """
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    scores = toxicity.train_chain(docs, labels, ["spam", "toxic"]).score(docs)
    is_toxic = F.col("p_toxic") > threshold
    return scores.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_spam")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's checksum and position in the packed 2,048-token sequences."""
    docs = corpus.read(spark, data_dir, "documents")
    return pack_with_checksums(docs, tokenizer_dir).drop("token_ids", "copy")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and add the CRC-32 of each piece's token ids."""
    pieces = packing.pack_documents(
        docs, corpus.tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    columns = ["doc_tokens", "sequence_id", "offset", "cost", "copy", "token_ids"]
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", *columns
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse back and hash their turns and loss spans."""
    formatted = F.col("formatted")
    parsed_turns = template.read_turns(formatted)
    lines = F.transform(
        parsed_turns, lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    paths = reply_trees.format_turns(turns, template)
    multipart = (
        paths.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered = paths.filter("n_parts = 1").union(multipart)
    parts = ordered.select(
        F.col("conv_id").cast("bigint"),
        lines.alias("turns"),
        template.read_spans(formatted, F.col("loss_spans")).alias("losses"),
        F.char_length(formatted).alias("n_chars"),
    )
    return tasks.map_partitions(parts, _digest_conversations, _CONVERSATION_DIGESTS)


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Hash each conversation incrementally with SHA-256. Its parts must arrive in order."""

    def compute_digest(conv_id: int, parts: Iterator[dict]) -> dict:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for part in parts:
            turns_hash.update("".join(part["turns"]).encode())
            loss_hash.update("".join(part["losses"]).encode())
            n_turns += len(part["turns"])
            loss_chars += sum(map(len, part["losses"]))
            n_chars += part["n_chars"]
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": n_chars,
        }

    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = starmap(compute_digest, groupby(rows, itemgetter("conv_id")))
    while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.Table.from_pylist(digest_batch).to_pydict()
