"""Test documents. All text here is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.sources.tables import create_literal_df

_SYLLABLES = (
    "an ber co da el fin go hu is jor ka lum me no op pra qui ros sta tu ul ve".split()
)

# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "row carried count n node root cell size copies copy shard keep hash position fingerprint kept"
    " n_words ratio band language target weight rank height sums terms labels fold id vector _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text that compresses about as well as natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "One Two",
    "one\ttwo\n",
    "no\u00a0break\u2003spaces\x85here \x1c \x00 and\u3000 \u00a0 more  ",
    "ÉCOLE İstanbul STRAẞE 漢字 😀😀 e\u0301 ▁under▁score",
    "école İSTANBUL straße 漢字 😀😀 e\u0301 ▁under▁score",
    "<s> </s> <unk> <0x41> <|endoftext|> it's <|endoftext|>x ### $5 & 7% |*|",
    "a line of some length\r\n  A LINE OF SOME LENGTH\nshort\nshort\n \n \na line of some length\r",
    "a line of some length\nshort\nnine char\nten chars!\n",
    "nine char\nten chars!",
    "la " * 300,
    "la " * 13,
    "tick tock " * 200,
    "x" * 70_001,
    " " * 3001 + "=" * 777,
    generate_text(1, 60_000),
    generate_text(1, 400) + "\n" + generate_text(2, 400),
)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a single-source DataFrame with three partitions from (doc_id, text) pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    df = create_literal_df(spark, pairs, "doc_id bigint, text string")
    return df.withColumn("source", F.lit("web")).repartition(3)


def make_dirty_documents(spark: SparkSession) -> DataFrame:
    """Create documents with duplicates, nulls and conflicting column names.

    ID 1 appears twice and shares its text with ID 2, ID 3 has two different texts, ID 4 has null
    text, and one row has a null ID.
    """
    shared = generate_text(10, 80)
    pairs = [
        (1, shared),
        (1, shared),
        (2, shared),
        (3, generate_text(11, 80)),
        (3, generate_text(12, 80)),
    ]
    return with_conflicting_columns(
        documents(spark, [*pairs, (4, None), (None, generate_text(13, 80))])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("mine")))


def write_documents(data_dir: Path, texts: Mapping[int, str | None]) -> str:
    """Write the documents table as three Parquet files, one per source, including a null source."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part, source in enumerate(["books", "web", None]):
        part_texts = dict(list(texts.items())[part::3])
        columns = {
            "doc_id": pa.array(part_texts, pa.int64()),
            "text": pa.array(part_texts.values(), pa.string()),
            "lang": pa.nulls(len(part_texts), pa.string()),
            "source": pa.array([source] * len(part_texts), pa.string()),
            "n_chars": pa.array(
                [len(text or "") for text in part_texts.values()], pa.int64()
            ),
        }
        pq.write_table(
            pa.table(columns), data_dir / "documents.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
