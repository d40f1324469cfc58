"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import compression_bands, corpus, jobs, line_dedup, mixing, simhash
from latewing.sources import storage
from latewing.sources.staging import shuffles_released
from latewing.sources.tables import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return compression_bands.drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that contains it, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the first document per group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so per-source word counts follow the cyclic weights 1, 2, 3, 1, ..."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the token IDs into sequences of length 2,048."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage's output is written to ``<stage>.parquet`` and read back by the next stage. Without
    ``output_dir``, the tables go to shared scratch storage and are kept until the application ends.
    """
    target_dir = output_dir or storage.create_scratch_folder(spark)
    docs = corpus.read(spark, sf_dir, "documents")
    with shuffles_released(spark):
        for stage_name, stage_fn in STAGES:
            docs = write_table(stage_fn(spark, docs, sf_dir), target_dir, stage_name)
    return docs
