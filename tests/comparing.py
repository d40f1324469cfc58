"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from latewing.sources.schemas import TABLE_SCHEMAS
from latewing.sources.tables import create_literal_df


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match DuckDB, ignoring row order, with rtol=1e-9 for floats."""
    try:
        assert_same_table(df.toArrow(), run_sql(data_dir, sql))
    except AssertionError as error:
        raise AssertionError(f"Spark and SQL differ on {data_dir}") from error


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def to_pandas_sorted_by_id(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by ``id``."""
    return df.toPandas().sort_values("id")


def evaluate_expression(
    spark: SparkSession, expression: Column, dtype: str, values: list
) -> list:
    """Evaluate ``expression`` for each value, passed in as column ``x``."""
    df = create_literal_df(spark, enumerate(values), f"position int, x {dtype}")
    # The shuffle prevents constant folding, so the expression runs as it would on a real table.
    return [
        value for _, value in rows(df.repartition(1).select("position", expression))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
