"""Jobs that ingest, validate, clean and split flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.functions.delays import early_as_zero
from latewing.operators import cleaning, sampling
from latewing.operators.deliveries import LINE_KEY, FlightLoader, audit_lines
from latewing.sources import schemas, storage
from latewing.sources.tables import read_flights, read_table

# Columns the ingestion jobs return for all flights loaded so far; the table has the full schema.
LOAD_REPORT_COLUMNS = (
    *LINE_KEY,
    "id",
    "fl_date",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "op_unique_carrier",
    "tail_num",
    "origin",
    "origin_city_name",
    "dest",
    "dest_city_name",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
    "dep_delay",
    "arr_delay",
    "fl_date_crs_dep_time",
    "fl_date_crs_arr_time",
)


def ingest_flight_files(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of flight CSV files, quarantining invalid lines with a rejection reason.

    The load is incremental: reruns with the same output directory read only new or changed files.
    """
    loader = FlightLoader(spark, storage.resolve_output_folder(spark, output_dir))
    loader.load_files(delivery_dir)
    return loader.flights.read().select(*LOAD_REPORT_COLUMNS)


def ingest_flight_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest flights from a table of raw CSV lines with line numbers."""
    loader = FlightLoader(spark, storage.resolve_output_folder(spark, output_dir))
    loader.load_lines(read_table(spark, data_dir, "flight_csv_lines"))
    return loader.flights.read().select(*LOAD_REPORT_COLUMNS)


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's accepted lines, duplicate lines and rejected lines by reason."""
    return audit_lines(read_table(spark, data_dir, "flight_csv_lines"))


def clean_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete flights with late and holdout flags, dropping the mostly null columns."""
    return cleaning.complete_flights(read_flights(spark, data_dir)).withColumns(
        {
            "is_late": cleaning.is_late(),
            "delay_early_zero": early_as_zero(F.col(schemas.LABEL)),
            "is_holdout": sampling.is_holdout(),
        }
    )


def late_flight_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, label and pre-departure columns of complete flights that arrived late."""
    return cleaning.select_pre_departure_columns(
        cleaning.filter_late_flights(read_flights(spark, data_dir))
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = sampling.SPLIT_SEED,
) -> DataFrame:
    """Randomly split all flights into ``train`` and ``test`` CSV files and return the assignments.

    The files are read back to check that each flight is in exactly one of them.
    """
    output_root = storage.resolve_output_folder(spark, output_dir)
    train, test = sampling.write_split(
        read_flights(spark, data_dir), output_root, test_share, seed
    )
    assignments = train.withColumn("side", F.lit("train")).union(
        test.withColumn("side", F.lit("test"))
    )
    return assignments.select(
        "id", "fl_date", "origin_city_name", schemas.LABEL, "side"
    )


def sample_flights(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 1234
) -> DataFrame:
    """Draw a reproducible random sample of an exact size, e.g. for weather lookups."""
    flights = read_flights(spark, data_dir)
    columns = ["id", "fl_date", "origin_city_name", "dest_city_name", schemas.LABEL]
    return sampling.draw_sample(flights.select(columns), size, seed).select(
        "draw_no", *columns
    )
