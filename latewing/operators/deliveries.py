"""Validate, parse and load the lines of incoming flight CSV files.

The input has one row per line: ``file_name``, ``line_no`` and ``raw_line``. Column order varies
between files, so each line is joined to its file's header. Lines are never grouped by file, so one
large file gets the same parallelism as many small ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from latewing.functions.clock import leading_date, scheduled_times
from latewing.functions.csv_fields import (
    field_text,
    is_clock_time,
    parse_field,
    split_fields,
)
from latewing.operators.lookup import join_lookup
from latewing.sources import schemas, storage
from latewing.sources.restartable import AppendTable, KeyedTable
from latewing.sources.staging import StagedTable, cached, stage
from latewing.sources.tables import create_literal_df
from latewing.sources.text_lines import list_file_versions, read_numbered_lines

LINE_KEY = ("file_name", "line_no")
REJECTION_REASONS = ("blank", "bad_shape", "bad_date", "bad_time", "no_airport")

_LOADED_SCHEMA = schemas.build_schema(
    file_name=StringType(),
    line_no=LongType(),
    **{field.name: field.dataType for field in schemas.FLIGHTS_SCHEMA},
    fl_date_crs_dep_time=TimestampNTZType(),
    fl_date_crs_arr_time=TimestampNTZType(),
)
_QUARANTINE_SCHEMA = schemas.build_schema(
    file_name=StringType(),
    line_no=LongType(),
    reason=StringType(),
    raw_line=StringType(),
)
_FILES_SCHEMA = schemas.build_schema(
    file_name=StringType(), version=LongType(), is_done=BooleanType()
)

# Load a larger backlog in batches to limit the number of file names held in memory.
_FILES_PER_BATCH = 10_000


def read_headers(lines: DataFrame) -> StagedTable:
    """Return each file's column count and 1-based flight column positions (0 if absent)."""
    positions = [
        f"int(array_position(names, '{n}')) AS {n}_at"
        for n in schemas.FLIGHTS_SCHEMA.names
    ]
    return stage(
        lines.filter(F.col("line_no") == 1)
        .dropDuplicates(["file_name"])
        .select("file_name", _parse_fields().alias("names"))
        .selectExpr("file_name", "array_size(names) AS n_columns", *positions)
    )


def validate_lines(lines: DataFrame, headers: StagedTable) -> DataFrame:
    """Add each line's ``fields``, its header's column positions, and its rejection ``reason``.

    The reason is the first of ``REJECTION_REASONS`` that applies, or null for a valid line.
    """
    header_columns = [name for name in headers.rows.columns if name != "file_name"]
    matches_header = (F.array_size("fields") == F.col("n_columns")).eqNullSafe(True)
    has_valid_times = is_clock_time(_get_field_text("crs_dep_time")) & is_clock_time(
        _get_field_text("crs_arr_time")
    )
    reason = (
        F.when(F.col("raw_line") == "", "blank")
        .when(~matches_header, "bad_shape")
        .when(leading_date(_get_field_text("fl_date")).isNull(), "bad_date")
        .when(~has_valid_times, "bad_time")
        .when(
            _get_field_text("origin").isNull() | _get_field_text("dest").isNull(),
            "no_airport",
        )
    )
    return (
        join_lookup(lines, headers, on=["file_name"], take=header_columns)
        .withColumn("fields", _parse_fields())
        .withColumn("reason", reason)
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count each file's duplicate lines, and its distinct data lines by validation result."""
    deduplicated = (
        validate_lines(lines, read_headers(lines))
        .groupBy(*LINE_KEY, "reason", (F.zeroifnull("id_at") > 0).alias("has_id"))
        .agg(F.count("*").alias("n_copies"))
    )
    is_data = F.col("line_no") != 1
    reason = F.col("reason")
    return deduplicated.groupBy("file_name", "has_id").agg(
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        F.count_if(is_data).alias("n_lines"),
        *(
            F.count_if(is_data & (reason == name)).alias(f"n_{name}")
            for name in REJECTION_REASONS
        ),
        F.count_if(is_data & reason.isNull()).alias("n_accepted"),
    )


def parse_lines(lines: DataFrame, headers: StagedTable) -> DataFrame:
    """Parse data lines into typed flight columns; rejected lines keep a ``reason`` and raw text."""
    typed_columns = [
        parse_field(_get_field_text(f.name), f.dataType).alias(f.name)
        for f in schemas.FLIGHTS_SCHEMA
    ]
    is_valid = F.col("reason").isNull()
    scheduled = scheduled_times()
    return (
        validate_lines(lines, headers)
        .filter(F.col("line_no") != 1)
        .select(*_QUARANTINE_SCHEMA.names, *typed_columns)
        .withColumns(
            {
                "raw_line": F.when(~is_valid, F.col("raw_line")),
                "fl_date_crs_dep_time": F.when(is_valid, scheduled["origin"]),
                "fl_date_crs_arr_time": F.when(is_valid, scheduled["dest"]),
            }
        )
    )


class FlightLoader:
    """Idempotently loads lines into a folder's ``flights`` and ``quarantine`` tables.

    A third table, ``files``, records each file version when its load starts and when it completes.
    Completed files are skipped, and stored lines are checked only for previously started files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.flights = AppendTable(
            spark, storage.join(folder, "flights"), _LOADED_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, storage.join(folder, "quarantine"), _QUARANTINE_SCHEMA
        )
        self.files = KeyedTable(
            spark, storage.join(folder, "files"), _FILES_SCHEMA, ["file_name"]
        )

    def load_files(self, folder: str) -> None:
        """Load a folder's CSV files, skipping lines that are already stored."""
        read_lines = partial(read_numbered_lines, self.spark, folder)
        self._load(list_file_versions(self.spark, folder), read_lines)

    def load_lines(self, lines: DataFrame) -> None:
        """Deduplicate and load numbered lines, skipping those that are already stored."""

        def read_lines(file_names: list[str]) -> DataFrame:
            return lines.filter(F.col("file_name").isin(file_names)).dropDuplicates(
                list(LINE_KEY)
            )

        version = F.xxhash64(F.count("*"), F.sum(F.hash("line_no")))
        self._load(lines.groupBy("file_name").agg(version.alias("version")), read_lines)

    def _load(
        self, file_versions: DataFrame, read_lines: Callable[[list[str]], DataFrame]
    ) -> None:
        load_status = self.files.read().withColumnRenamed("version", "noted")
        with_status = file_versions.join(load_status, "file_name", "left")
        pending = with_status.filter("(is_done AND noted = version) IS NOT TRUE").drop(
            "noted"
        )
        pending_iter = stage(pending).rows.toLocalIterator()
        while files := list(islice(pending_iter, _FILES_PER_BATCH)):
            self._note(files, is_done=False)
            started_files = [
                file.file_name for file in files if file.is_done is not None
            ]
            with storage.short_lived_scratch(self.spark):
                self._store(
                    read_lines([file.file_name for file in files]), started_files
                )
            self._note(files, is_done=True)

    def _note(self, files: list[Row], is_done: bool) -> None:
        status_rows = [(file.file_name, file.version, is_done) for file in files]
        self.files.upsert(
            create_literal_df(self.spark, status_rows, _FILES_SCHEMA).coalesce(1)
        )

    def _store(self, lines: DataFrame, started_files: list[str]) -> None:
        """Append only lines missing from both tables, so an interrupted load is safe to retry."""
        new_lines = lines
        if started_files:
            accepted, rejected = (
                t.read().select(*LINE_KEY) for t in (self.flights, self.quarantine)
            )
            existing_keys = accepted.union(rejected).filter(
                F.col("file_name").isin(started_files)
            )
            new_lines = lines.join(existing_keys, list(LINE_KEY), "left_anti")
        with cached(parse_lines(new_lines, read_headers(lines))) as parsed:
            self.flights.append(parsed.filter(F.col("reason").isNull()))
            self.quarantine.append(parsed.filter(F.col("reason").isNotNull()))


def _parse_fields() -> Column:
    return F.transform(split_fields(F.col("raw_line")), field_text)


def _get_field_text(column: str) -> Column:
    return F.expr(f"get(fields, {column}_at - 1)")
