"""Batch and streaming access to the input tables in a data folder.

A table called NAME resolves to the file or folder ``NAME.parquet``, falling back to ``NAME.csv``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from latewing.functions.clock import leading_date
from latewing.sources import schemas, storage
from latewing.sources.csv_files import conform_to_schema, read_csv_text
from latewing.sources.staging import stage


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder as Parquet or CSV."""
    return bool(_find_table_paths(spark, data_dir, [name]))


def compute_tables_version(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Hash the names, sizes and modification times of the tables' files without opening them."""
    files = list_files(spark, _find_table_paths(spark, data_dir, names))
    return files.agg(F.hex(F.zeroifnull(files_digest()))).first()[0]


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List files recursively with their ``path``, ``length`` and ``modificationTime``."""
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def files_digest() -> Column:
    """Aggregate ``list_files`` rows into a hash that detects added, removed or modified files."""
    return F.bit_xor(
        F.xxhash64(F.substring_index("path", "/", -1), "length", "modificationTime")
    )


def _find_table_paths(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[str]:
    paths = (
        storage.join(data_dir, f"{n}.{ext}")
        for n in names
        for ext in ("parquet", "csv")
    )
    return [path for path in paths if storage.exists(spark, path)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, generating ids for flight CSVs that lack them."""
    schema = schemas.TABLE_SCHEMAS[name]
    parquet_path, csv_path = (
        storage.join(data_dir, f"{name}.{ext}") for ext in ("parquet", "csv")
    )
    if storage.exists(spark, parquet_path) or not storage.exists(spark, csv_path):
        return spark.read.schema(schema).parquet(parquet_path)

    # Spark output is already split into task-sized files, so multiline mode loses no parallelism.
    written_by_spark = storage.exists(spark, storage.join(csv_path, "_SUCCESS"))
    raw_df = read_csv_text(spark, csv_path, multiline=written_by_spark)
    typed_df = conform_to_schema(raw_df, schema)
    if "id" in schema.names and "id" not in raw_df.columns:
        # Generated ids depend on the input splits, so materialize the rows to keep them stable.
        return stage(typed_df.withColumn("id", F.monotonically_increasing_id())).rows
    return typed_df


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write or replace a Parquet table in a folder and read it back."""
    path = storage.join(data_dir, f"{name}.parquet")
    with storage.replacing(df.sparkSession, path) as temp_path:
        df.write.parquet(temp_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical flights, including their outcomes."""
    return read_table(spark, data_dir, "flights")


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scheduled flights, with ``fl_date`` parsed as a date."""
    return with_schedule_date(read_table(spark, data_dir, "flight_schedule"))


def with_schedule_date(schedule: DataFrame) -> DataFrame:
    """Replace the ``fl_date`` string with the date parsed from its prefix."""
    return schedule.withColumn("fl_date", leading_date(F.col("fl_date")))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files as they arrive."""
    # Spark only streams folders and globs; using a glob lets the name match a single file too.
    pattern = storage.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def append_literal_rows(df: DataFrame, rows: Iterable[Sequence]) -> DataFrame:
    """Append a few literal rows, such as zero-weight placeholders for empty groups."""
    return df.union(create_literal_df(df.sparkSession, rows, df.schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
