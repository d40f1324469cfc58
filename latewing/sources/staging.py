"""Materialize intermediate tables for reuse and collect their size statistics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from latewing.functions.sql_text import quoted
from latewing.sources import storage

_BYTES_PER_FIELD = 8
_MAX_CACHED_COLUMNS = 40
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and its size; ``n_bytes`` estimates numeric, string and array data."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def stage(frame: DataFrame) -> StagedTable:
    """Write ``frame`` to shared scratch storage and collect size metrics in the same pass.

    Unlike caching, this truncates the lineage, survives executor loss and needs no unpersist.
    """
    spark = frame.sparkSession
    path = storage.join(storage.create_scratch_folder(spark), "rows")
    observation = Observation()
    frame.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.sum(_estimate_row_bytes(frame.schema)).alias("n_bytes"),
    ).write.parquet(path)
    metrics = observation.get
    staged_df = spark.read.schema(frame.schema).parquet(path)
    return StagedTable(staged_df, metrics["n_rows"], metrics["n_bytes"] or 0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def kept(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits: cache it if narrow, otherwise write it to Parquet.

    A cache retains the input partitioning regardless of row width and does not compress doubles.
    Parquet files are compressed and are read in normal-sized splits.
    """
    if len(frame.columns) <= _MAX_CACHED_COLUMNS:
        with cached(frame):
            yield frame
    else:
        with storage.temporary_folder(frame.sparkSession) as folder:
            path = storage.join(folder, "rows")
            frame.write.parquet(path)
            yield frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of staged tables is then its largest step, not the total.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # If contexts overlap across threads, only the one that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _estimate_row_bytes(schema: StructType) -> Column:
    fixed_size = f"{_BYTES_PER_FIELD * (len(schema) + 1)}L"
    string_sizes = [
        f"coalesce(octet_length({quoted(field.name)}), 0)"
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    array_sizes = [
        f"{_BYTES_PER_FIELD}L * coalesce(array_size({quoted(field.name)}), 0)"
        for field in schema
        if isinstance(field.dataType, ArrayType)
    ]
    return F.expr(" + ".join([fixed_size, *string_sizes, *array_sizes]))
