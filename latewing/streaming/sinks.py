"""Streaming sinks that store the checkpoint next to the output table so the two stay in sync.

Each sink processes all available input and then returns. Calling it again with the same directory,
on a schedule or after a failure, resumes without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from latewing.sources import storage
from latewing.sources.restartable import KeyedTable
from latewing.sources.tables import create_literal_df, write_table


def upsert_available(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the table's rows.

    Each micro-batch contains the full aggregate for every updated key, so replays are idempotent.
    """
    return merge_available(
        agg_df, lambda batch_df, _: batch_df, agg_df.schema, keys, output_dir
    )


def merge_available(
    stream: DataFrame,
    merge: Callable[[DataFrame, KeyedTable], DataFrame],
    schema: StructType,
    keys: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    """Upsert ``merge(batch_df, table)`` for each micro-batch and return the table's rows.

    A micro-batch may be replayed after a failure, so ``merge`` must be idempotent.
    """
    spark = stream.sparkSession
    sink_dir = storage.resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, storage.join(sink_dir, "table"), schema, keys)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with storage.short_lived_scratch(spark):
            table.upsert(merge(batch_df, table))

    _run_until_complete(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch), sink_dir
    )
    return table.read()


def append_available(
    stream: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    schema: StructType,
    output_dir: str | None,
) -> DataFrame:
    """Append each ``enrich(batch_df)`` to a Parquet table exactly once and return the table's rows.

    Each micro-batch is written to its own directory, which is overwritten on replay after a failure.
    """
    spark = stream.sparkSession
    sink_dir = storage.resolve_output_folder(spark, output_dir)
    path = storage.join(sink_dir, "table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.short_lived_scratch(spark):
            write_table(
                enrich(batch_df).select(*schema.names), path, f"batch-{batch_id:010d}"
            )

    _run_until_complete(stream.writeStream.foreachBatch(append_batch), sink_dir)
    if not storage.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _run_until_complete(writer: DataStreamWriter, sink_dir: str) -> None:
    checkpointed_writer = writer.option(
        "checkpointLocation", storage.join(sink_dir, "checkpoint")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
