"""CSV readers and writers that match columns by header name and round-trip values exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from latewing.functions.sql_text import quoted
from latewing.sources import storage
from latewing.sources.schemas import HEADER_ALIASES

# A Unicode noncharacter used as the null marker, so an unquoted empty field is still read as null
# while a quoted empty field stays an empty string.
_SENTINEL_CHAR = chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> None:
    """Write or replace a CSV folder with headers, doubling quotes and preserving whitespace."""
    with storage.replacing(df.sparkSession, path) as temp_path:
        df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
            temp_path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files into a DataFrame with ``schema``, matching columns by header name.

    Extra columns are ignored. Missing columns, NaN and malformed values become null. The read
    fails unless all files have the same header; use ``deliveries`` to load files that differ.
    ``multiline`` allows line breaks inside fields, but limits parallelism to one task per file.
    """
    return conform_to_schema(read_csv_text(spark, paths, multiline), schema)


def read_csv_text(
    spark: SparkSession, paths: str | list[str], multiline: bool = False
) -> DataFrame:
    """Read CSV files with one string column per header name."""
    return spark.read.csv(
        paths,
        header=True,
        escape='"',
        nullValue=_SENTINEL_CHAR,
        multiLine=multiline,
        enforceSchema=False,
    )


def conform_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast string columns to match ``schema``."""
    headers = {
        HEADER_ALIASES[name]: name for name in raw_df.columns if name in HEADER_ALIASES
    }
    headers |= {name: name for name in raw_df.columns}

    def get_column(name: str) -> Column:
        return (
            F.col(quoted(headers[name]))
            if name in headers
            else F.lit(None).cast("string")
        )

    return raw_df.select(
        [_cast_text(get_column(f.name), f.dataType).alias(f.name) for f in schema]
    )


def _cast_text(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # Exports format integer columns that contain nulls as floats, e.g. 12.0.
        return F.regexp_replace(column, r"\.0+$", "").try_cast(data_type)
    if isinstance(data_type, DoubleType):
        number = column.try_cast(data_type)
        return F.when(F.abs(number) < float("inf"), number)
    return column.try_cast(data_type)
