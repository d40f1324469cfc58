"""Versioned Parquet tables that stay consistent across job failures and restarts.

Each write goes to a new version folder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so an interrupted job cannot corrupt existing rows, and a
DataFrame keeps seeing the version it was read from. Only one job may write at a time.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from latewing.sources import storage
from latewing.sources.tables import create_literal_df

_VERSION_COLUMN = "_version"
_FOLDER_NAME_PATTERN = re.compile(r"(?P<version>\d+)-(?P<kind>rows|snapshot)-\w+")


class AppendTable:
    """An append-only table with atomic writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def append(self, df: DataFrame) -> None:
        """Append rows atomically; an interrupted write adds nothing."""
        self._write(df, "rows")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self._live_folders()).drop(_VERSION_COLUMN)

    def _write(self, df: DataFrame, kind: str) -> None:
        version = 1 + max(
            (int(match["version"]) for match in self._folders()), default=0
        )
        path = storage.join(
            self.path, storage.generate_unique_name(f"{version:010d}-{kind}")
        )
        df.select(
            *self.schema.names, F.lit(version).alias(_VERSION_COLUMN)
        ).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(
            path
        )

    def _folders(self) -> list[re.Match]:
        names = storage.list_names(self.spark, self.path)
        return [match for match in map(_FOLDER_NAME_PATTERN.fullmatch, names) if match]

    def _live_folders(self) -> list[str]:
        """List committed folders, newest first, up to and including the latest snapshot."""
        committed_paths = []
        for match in reversed(self._folders()):
            path = storage.join(self.path, match.string)
            if storage.exists(self.spark, storage.join(path, "_SUCCESS")):
                committed_paths.append(path)
                if match["kind"] == "snapshot":
                    break
        return committed_paths

    def _scan(self, folders: list[str]) -> DataFrame:
        file_schema = StructType(
            [*self.schema, StructField(_VERSION_COLUMN, IntegerType())]
        )
        if not folders:
            return create_literal_df(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(*folders)


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and reads select the latest row per key. After
    ``snapshot_every`` writes the table is compacted into a snapshot to keep reads cheap; folders
    older than the latest snapshot are no longer read and may be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._writing = threading.Lock()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``df`` must have at most one row per key."""
        with self._writing:
            self.append(df)
            if len(self._live_folders()) > self.snapshot_every:
                self._write(self.read(), "snapshot")

    def read(self, among: Column | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered by the key predicate ``among``."""
        folders = self._live_folders()
        df = self._scan(folders) if among is None else self._scan(folders).filter(among)
        if len(folders) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(
                F.desc(_VERSION_COLUMN)
            )
            df = df.withColumn("_age", F.row_number().over(version_window)).filter(
                "_age = 1"
            )
        return df.select(*self.schema.names)
