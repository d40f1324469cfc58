"""Unpivot columns into rows in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.sql_text import quoted

_PARTITION_COUNT_UPPER_BOUND = 2**24


def explode_rows(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Build a generator expression for ``select`` that emits the given rows for each input row.

    Each value is a Column or a literal. Strings are treated as literals, not column names.
    """
    structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))


def explode_endpoints(flights: DataFrame) -> DataFrame:
    """Explode flights into origin and destination rows of (``airport``, ``city``, ``obs_date``)."""
    endpoints = [
        (F.col(prefix), F.col(f"{prefix}_city_name")) for prefix in ("origin", "dest")
    ]
    return flights.select(
        explode_rows(["airport", "city"], endpoints), F.col("fl_date").alias("obs_date")
    )


def unpivot_numeric(columns: Sequence[str]) -> Column:
    """Build a generator expression that emits (``position``, ``value``) for each numeric column.

    Grouping by ``position`` then summarizes any number of columns with one small aggregation.
    """
    casts = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.posexplode(F.expr(f"array({casts})")).alias("position", "value")


def unpivot_categorical(columns: Sequence[str]) -> Column:
    """Build a generator expression that emits ``position`` and a string ``category`` per column."""
    casts = ", ".join(f"string({quoted(name)})" for name in columns)
    return F.posexplode(F.expr(f"array({casts})")).alias("position", "category")


def name_at_position(columns: Sequence[str]) -> Column:
    """Return the source column name of an unpivoted row."""
    return F.lit(list(columns))[F.col("position")]


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing rows or partitions.

    Spark fuses adjacent operators into one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. With dozens of columns, occasional boundaries give about a 3x speedup.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
