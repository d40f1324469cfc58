"""Test PCA and the PCA-based naive Bayes classifier against NumPy."""

import json

import numpy as np
import pytest

from latewing.models.components import PrincipalComponents
from latewing.plans import components, features_sql
from tests import brute_force, samples
from tests.comparing import rows


def compute_principal_axes(centered):
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    signs = np.sign([axis[abs(axis).argmax()] for axis in axes])
    return singular_values**2, axes * signs[:, None]


def test_wide_table_pca_matches_numpy(spark, messy_dir, tmp_path):
    sql = f"FROM flights JOIN ({features_sql.OWN_GROUP_DELAY_STATS}) USING (id)"
    wide = brute_force.query(messy_dir, sql)[list(components.WIDE_COLUMNS)]
    assert wide.shape[1] == 87
    centered = (wide - wide.mean()).fillna(0).to_numpy()
    variances, axes = compute_principal_axes(centered)
    cumulative_ratios = variances.cumsum() / variances.sum()

    explained = rows(components.pca_explained_variance(spark, messy_dir))
    np.testing.assert_allclose(
        explained, list(enumerate(cumulative_ratios, 1)), rtol=1e-9
    )
    scores = np.array(
        rows(components.pca_flight_scores(spark, messy_dir, str(tmp_path)))
    )
    np.testing.assert_allclose(
        scores, np.c_[wide.index, centered @ axes[:6].T], atol=1e-6
    )
    report = json.loads((tmp_path / "explained_variance.json").read_text())
    assert report["share"] == pytest.approx(cumulative_ratios[5])
    loadings = components.pca_loadings(spark, messy_dir).toPandas()
    loading_matrix = loadings.pivot(
        index="component", columns="column_name", values="loading"
    )
    np.testing.assert_allclose(loading_matrix[wide.columns], axes[:6], atol=1e-9)


def test_naive_bayes_matches_brute_force_and_skips_invalid_vectors(
    spark, messy_dir, tmp_path
):
    input_rows = samples.read_rows(messy_dir, "embeddings")
    valid_rows = [
        row for row in input_rows if row["embedding"] and row["label"] is not None
    ]
    valid_rows[0]["vec_id"] = -9
    invalid_vectors = [
        [1.0] * 63,
        *([1.0] * 63 + [value] for value in (None, np.nan, -np.inf)),
    ]
    input_rows += [
        {"vec_id": 10**6 + n, "embedding": vector, "label": 1}
        for n, vector in enumerate(invalid_vectors)
    ]

    x, labels = (
        np.array([row[name] for row in valid_rows]) for name in ("embedding", "label")
    )
    is_train = np.array([row["vec_id"] % 10 >= 3 for row in valid_rows])
    classes = np.unique(labels[is_train])
    expected = []
    for variant, scale in (("raw", 1), ("scaled", x[is_train].std(0))):
        centered = (x - x[is_train].mean(0)) / scale
        scores = centered @ compute_principal_axes(centered[is_train])[1][:2].T
        joint_likelihoods = []
        for label in classes:
            class_scores = scores[is_train & (labels == label)]
            variance = class_scores.var(0) + 1e-9 * scores[is_train, 0].var()
            density = np.exp(
                -((scores - class_scores.mean(0)) ** 2) / variance / 2
            ) / np.sqrt(variance)
            joint_likelihoods.append(len(class_scores) * density.prod(1))
        is_correct = (classes[np.argmax(joint_likelihoods, 0)] == labels)[~is_train]
        expected.append(
            (
                variant,
                is_train.sum(),
                len(is_correct),
                is_correct.sum(),
                pytest.approx(is_correct.mean()),
            )
        )

    data_dir = samples.write_tables(tmp_path, embeddings=input_rows)
    assert rows(components.pca_naive_bayes(spark, data_dir)) == expected


def test_partition_count_is_based_on_wide_table_size(
    spark, tmp_path, monkeypatch, setting
):
    partition_counts = []
    original_fit = PrincipalComponents._fit

    def spy_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(PrincipalComponents, "_fit", spy_fit)
    flights = [
        samples.make_flight(n, tail_num=f"N{n % 9}", arr_delay=n % 17)
        for n in range(100)
    ]
    data_dir = samples.write_tables(tmp_path, flights=flights)
    setting(
        "spark.sql.files.maxPartitionBytes",
        str((tmp_path / "flights.parquet").stat().st_size),
    )
    assert rows(components.pca_explained_variance(spark, data_dir))[-1] == (87, 1)
    assert partition_counts[0] > 1
