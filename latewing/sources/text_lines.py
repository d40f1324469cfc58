"""Read a folder of text files as numbered lines, splitting large files across tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators.lookup import join_lookup
from latewing.operators.ranking import with_running_totals
from latewing.sources import storage
from latewing.sources.staging import stage
from latewing.sources.tables import files_digest, list_files


def list_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file_name`` in a folder with a ``version`` hash for change detection."""
    files = list_files(spark, [folder]).groupBy(_file_name(spark, folder))
    return files.agg(files_digest().alias("version"))


def read_numbered_lines(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``raw_line`` for all files, or only ``names``.

    A subfolder is treated as one logical file, with its part files concatenated in name order.
    Each task numbers the lines in its own block, and cumulative line counts then give each block's
    offset, so the text itself is never shuffled.
    """
    # Spark treats paths as globs, so escape special characters in file names.
    paths = [
        storage.join(folder, re.sub(r"[][*?{}\\]", r"\\\g<0>", name))
        for name in names or ()
    ]
    lines = stage(
        spark.read.text(paths or folder, recursiveFileLookup=True).select(
            _file_name(spark, folder),
            F.col("_metadata.file_path").alias("piece"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
    ).rows

    block_stats = lines.groupBy("file_name", "piece", "block").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    offsets = with_running_totals(
        block_stats,
        by=["file_name"],
        order=["piece", "block"],
        last_line=F.col("n_lines"),
    ).select(
        "piece", "block", (F.col("last_line") - F.col("last_position")).alias("offset")
    )
    return join_lookup(
        lines, stage(offsets), on=["piece", "block"], take=["offset"]
    ).select(
        "file_name", (F.col("position") + F.col("offset")).alias("line_no"), "raw_line"
    )


def _file_name(spark: SparkSession, folder: str) -> Column:
    """Extract the name of the top-level entry in ``folder`` from a row's source file path."""
    depth = storage.get_absolute_path(spark, folder).rstrip("/").count("/")
    uri_path = F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
    entry = F.split_part(uri_path, F.lit("/"), F.lit(depth + 2))
    return F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B"))).alias("file_name")
