"""Deterministic splits, folds and samples based on flight ids.

Split and fold assignments are unaffected by row order, partitioning, task retries or new flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators.cleaning import complete_flights
from latewing.operators.ranking import get_top_n
from latewing.sources import storage
from latewing.sources.csv_files import read_csv, write_csv
from latewing.sources.staging import stage

HOLDOUT_EVERY = 5
N_FOLDS = 5
TEST_FRACTION = 0.2
SPLIT_SEED = 729

_HASH_BUCKETS = 2**53
_SPARE_DRAWS = 100


def is_holdout() -> Column:
    """Return whether the flight is in the 20% holdout set used for model validation."""
    return F.col("id") % HOLDOUT_EVERY == 0


def fold() -> Column:
    """Return the flight's cross-validation fold, which is independent of the holdout split."""
    bucket = F.pmod(F.col("id"), F.lit(HOLDOUT_EVERY * N_FOLDS))
    return F.floor(bucket / HOLDOUT_EVERY).cast("int")


def training_flights(flights: DataFrame) -> DataFrame:
    """Return the complete, non-holdout flights used to fit models and encoders."""
    return complete_flights(flights).filter(~is_holdout())


def holdout_flights(flights: DataFrame) -> DataFrame:
    """Return the complete holdout flights used for model validation."""
    return complete_flights(flights).filter(is_holdout())


def random_split(
    flights: DataFrame, test_fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test), assigning flights to test with probability ``test_fraction``."""
    is_test = _lot(seed) < test_fraction
    return flights.filter(~is_test), flights.filter(is_test)


def write_split(
    flights: DataFrame,
    folder: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Write a random split to the CSV folders ``train`` and ``test``, and read both back.

    Raises ``RuntimeError`` unless each flight is in exactly one of them.
    """

    def write_and_reload(split_name: str, df: DataFrame) -> DataFrame:
        write_csv(df, storage.join(folder, split_name))
        return read_csv(
            df.sparkSession, storage.join(folder, split_name), df.schema, multiline=True
        )

    train, test = map(
        write_and_reload, ("train", "test"), random_split(flights, test_fraction, seed)
    )
    validate_same_flight_ids(flights, train.union(test))
    return train, test


def validate_same_flight_ids(source: DataFrame, copy: DataFrame) -> None:
    """Raise ``RuntimeError`` unless every id has the same row count in ``source`` and ``copy``."""
    deltas = source.selectExpr("id", "1 AS n").union(copy.selectExpr("id", "-1 AS n"))
    n_mismatched = (
        deltas.groupBy("id").agg(F.sum("n").alias("n")).filter("n != 0").count()
    )
    if n_mismatched:
        raise RuntimeError(f"{n_mismatched} flights were lost, doubled or added.")


def draw_sample(flights: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` flights (all, if fewer) without replacement, numbered by ``draw_no``.

    Selects the flights with the lowest hash values. Only candidates below a hash threshold are
    ranked; in the unlikely case that there are too few, it falls back to ranking all flights.
    """
    hashed_df = flights.withColumn("_lot", _lot(seed))
    prefiltered = stage(
        hashed_df.filter(F.col("_lot") * flights.count() < 2 * size + _SPARE_DRAWS)
    )
    candidates = prefiltered.rows if prefiltered.n_rows >= size else hashed_df
    return get_top_n(candidates, ["_lot", "id"], size, "draw_no").drop("_lot")


def _lot(seed: int) -> Column:
    """Hash the seed and flight id to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )
