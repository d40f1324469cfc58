"""Shared helpers for reading input tables, splitting words and deduplicating documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.sources import storage

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, name)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def count_words(text: Column) -> Column:
    """Count the words in the text, as defined by ``words``."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per key, chosen deterministically, and drop rows with a null key.

    The keys are checked first, so the text is shuffled only if there are duplicates.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null
    keyed_rows = non_null.select(key, F.struct("*").alias("row"))
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row")))
    return keyed_rows.groupBy(key).agg(selected_row.alias("row")).select("row.*")
