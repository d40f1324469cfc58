"""Jobs that describe the distribution of arrival delay.

Most return results for two populations: 'all' and 'trimmed'. The latter excludes delays of at
least three times the sample standard deviation.
"""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing import persistence
from latewing.models.labels import NORMALIZER_FOLDER, Normalized, Normalizer
from latewing.models.run import load_current_normalizer
from latewing.operators import distribution, hypothesis_tests
from latewing.operators.likelihood import fit_lognormal
from latewing.sources import storage
from latewing.sources.schemas import LABEL
from latewing.sources.tables import (
    create_literal_df,
    read_flights,
    compute_tables_version,
)

_BY_POPULATION = ("population",)


def delay_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay, with the central 68% interval of a fitted normal distribution."""
    summary = distribution.summarize(
        _read_population_counts(spark, data_dir), _BY_POPULATION
    )
    return summary.withColumnsRenamed(
        {name: f"{name}_delay" for name in ("mean", "median", "std")}
    )


def delay_histogram(spark: SparkSession, data_dir: str, n_bins: int = 500) -> DataFrame:
    """Compute an equal-width histogram of arrival delay."""
    return distribution.histogram(
        _read_population_counts(spark, data_dir), _BY_POPULATION, n_bins
    )


def delay_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test arrival delay for normality using skewness and kurtosis."""
    return hypothesis_tests.normality_test(
        _read_population_counts(spark, data_dir), _BY_POPULATION
    )


def delay_qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Q-Q table comparing arrival delay percentiles with a normal distribution."""
    qq_df = distribution.qq_table(
        _read_population_counts(spark, data_dir), _BY_POPULATION
    )
    return qq_df.withColumnRenamed("quantile", "delay_quantile")


def fit_delay_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-parameter log-normal distribution to arrival delay by maximum likelihood."""
    return fit_lognormal(_read_population_counts(spark, data_dir), "population")


def lognormal_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of trimmed delays against each population's log-normal fit."""
    counts = _read_population_counts(spark, data_dir)
    fits = fit_lognormal(counts, "population").withColumnRenamed(
        "population", "fitted_on"
    )
    trimmed_counts = counts.filter(F.col("population") == "trimmed")
    return hypothesis_tests.lognormal_ks_test(trimmed_counts, fits, "fitted_on")


def fit_label_normalizer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the power transform that makes arrival delay approximately normal.

    Model jobs with the same output folder reuse it instead of refitting.
    """
    schema = (
        "n bigint, power_lambda double, transformed_mean double, transformed_std double"
    )
    *parameters, _ = astuple(_load_or_fit_normalizer(spark, data_dir, output_dir))
    return create_literal_df(spark, [parameters], schema)


def normalize_delay_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved normalizer to each flight's delay, then inverse-transform it to minutes.

    A normalizer is fitted only if the output folder has none for this version of the flights table.
    """
    normalizer = _load_or_fit_normalizer(spark, data_dir, output_dir)
    return (
        read_flights(spark, data_dir)
        .select("id", LABEL, normalizer.forward(F.col(LABEL)).alias("normalized_delay"))
        .withColumn(
            "restored_delay", F.round(normalizer.inverse(F.col("normalized_delay")), 6)
        )
    )


def normalized_delay_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of normalized delays to assess normality."""
    normalized_delay = _load_or_fit_normalizer(spark, data_dir, output_dir).forward(
        F.col("value")
    )
    counts = _read_population_counts(spark, data_dir).withColumn(
        "value", normalized_delay
    )
    return distribution.histogram(counts, _BY_POPULATION, n_bins)


def _read_population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.build_population_counts(read_flights(spark, data_dir), LABEL)


def _load_or_fit_normalizer(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Normalizer:
    output_folder = storage.resolve_output_folder(spark, output_dir)
    if saved_normalizer := load_current_normalizer(spark, data_dir, output_folder):
        return saved_normalizer
    input_version = compute_tables_version(spark, data_dir, ["flights"])
    path = storage.join(output_folder, NORMALIZER_FOLDER)
    normalizer = Normalized().fit(read_flights(spark, data_dir))
    persistence.replace(spark, replace(normalizer, fitted_on=input_version), path)
    return persistence.load(spark, path)
