"""PCA jobs for dimensionality reduction of wide tables."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.features.scaling import Scale
from latewing.features.schedule import NUMERIC_SCHEDULE_COLUMNS
from latewing.features.weather import Weather
from latewing.models.components import (
    GaussianBayes,
    PrincipalComponents,
    PrincipalComponentsModel,
)
from latewing.models.run import write_report
from latewing.operators.cleaning import REQUIRED_OUTCOMES
from latewing.plans.features import OWN_GROUP_STATS, with_own_group_stats
from latewing.sources import storage
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df, read_flights, read_table

# The wide flight table includes outcome columns because it is used for analysis, not prediction.
WIDE_COLUMNS = (
    "mkt_carrier_fl_num",
    "op_carrier_fl_num",
    *NUMERIC_SCHEDULE_COLUMNS,
    "cancelled",
    *REQUIRED_OUTCOMES,
    *OWN_GROUP_STATS.outputs,
)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide flight table's cumulative explained variance ratio by component count."""
    _, pca_model = _fit_wide_pca(spark, data_dir, 1)
    cumulative_ratios = enumerate(pca_model.cumulative_shares(), start=1)
    return create_literal_df(
        spark, cumulative_ratios, "n_components int, cumulative_share double"
    )


def pca_flight_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Return PCA scores for each complete flight and write an explained variance report."""
    wide_df, pca_model = _fit_wide_pca(spark, data_dir, k)
    report = {"n_components": k, "share": pca_model.cumulative_shares()[k - 1]}
    write_report(
        spark,
        storage.resolve_output_folder(spark, output_dir),
        "explained_variance",
        report,
    )
    return pca_model.transform(wide_df).select("id", *pca_model.outputs)


def pca_loadings(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return the loadings of the wide flight table's first ``k`` principal components."""
    _, pca_model = _fit_wide_pca(spark, data_dir, k)
    loadings = [
        (component, column, loading)
        for component, component_loadings in enumerate(pca_model.loadings, start=1)
        for column, loading in zip(pca_model.columns, component_loadings, strict=True)
    ]
    return create_literal_df(
        spark, loadings, "component int, column_name string, loading double"
    )


def pca_naive_bayes(
    spark: SparkSession, data_dir: str, n_values: int = 64
) -> DataFrame:
    """Evaluate Gaussian naive Bayes on two principal components of raw and scaled embeddings.

    Accuracy is measured on a 30% test set, split by vector id.
    """
    columns = tuple(f"v{index}" for index in range(n_values))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(F.col("label").isNotNull() & (F.array_size("embedding") == n_values))
        .filter(F.forall("embedding", lambda value: F.abs(value) < float("inf")))
        .selectExpr(
            "label",
            "pmod(vec_id, 10) < 3 AS is_test",
            *(
                f"double(embedding[{index}]) AS {name}"
                for index, name in enumerate(columns)
            ),
        )
    )
    is_test = F.col("is_test")

    def evaluate(variant: str, *preprocessing_stages: Scale) -> DataFrame:
        stages = [
            *preprocessing_stages,
            PrincipalComponents(columns, 2),
            GaussianBayes(("pc1", "pc2")),
        ]
        predictions = (
            Pipeline(stages=stages).fit(vectors.filter(~is_test)).transform(vectors)
        )
        n_correct = F.count_if(is_test & (F.col("predicted_label") == F.col("label")))
        return predictions.agg(
            F.lit(variant).alias("variant"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            n_correct.alias("n_correct"),
            F.try_divide(n_correct, F.count_if(is_test)).alias("accuracy"),
        )

    tasks = [partial(evaluate, "raw"), partial(evaluate, "scaled", Scale(columns))]
    raw_metrics, scaled_metrics = run_concurrently(spark, tasks)
    return raw_metrics.unionByName(scaled_metrics)


def _fit_wide_pca(
    spark: SparkSession, data_dir: str, k: int
) -> tuple[DataFrame, PrincipalComponentsModel]:
    """Return the imputed wide flight table and a PCA model fitted on its unscaled columns."""
    wide_df = with_own_group_stats(
        read_flights(spark, data_dir), Weather.read(spark, data_dir)
    )
    # Stage to files to repartition on read; caching would keep the input partitions at 20x the size.
    staged_df = stage(wide_df.select("id", *WIDE_COLUMNS)).rows
    imputed_df = (
        Scale(WIDE_COLUMNS, unscaled=WIDE_COLUMNS).fit(staged_df).transform(staged_df)
    )
    return imputed_df, PrincipalComponents(WIDE_COLUMNS, k).fit(imputed_df)
