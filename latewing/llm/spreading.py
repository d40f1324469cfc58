"""Salted joins that spread skewed keys across tasks without collecting or broadcasting data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, salting the join keys with a hash of ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys stay cheap.
    """
    salted_df = _add_salt(df, salt_by)
    replicated_df = (
        salted_df.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task."""
    salted_df = _add_salt(df, salt_by)
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(
            F.collect_set(_SALT).alias(_SALT),
            *(c.alias(name) for name, c in aggs.items()),
        )
        .withColumn(_SALT, F.explode(_SALT))
    )
    return salted_df.join(aggregates_df, [*keys, _SALT]).drop(_SALT)


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a deterministic hash-based salt, so retried tasks send each row to the same partition."""
    n_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
