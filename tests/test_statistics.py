"""Test distribution fits, significance tests and estimates against brute force and known cases."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from latewing.models.labels import Normalized
from latewing.operators.frequencies import count_values
from latewing.operators.hypothesis_tests import rank_sum_tests
from latewing.operators.profiling import profile_numeric_columns
from latewing.operators.trends import label_correlations
from latewing.plans import (
    delay_patterns,
    delay_patterns_sql,
    delay_shape,
    profiles,
    profiles_sql,
    weather_effects,
    weather_effects_sql,
)
from latewing.sources.tables import create_literal_df
from tests import brute_force, samples
from tests.comparing import assert_matches_sql, rows, run_sql


def write_flights_with_delays(directory, delays):
    flights = [
        samples.make_flight(id, arr_delay=delay) for id, delay in enumerate(delays)
    ]
    return samples.write_tables(directory, flights=flights)


def index_by_first_column(df):
    return {row[0]: row for row in df.collect()}


def test_normality_test_matches_reference_formulas(spark, tmp_path):
    x = np.rint(np.random.default_rng(2).gamma(4, 10, size=60))
    n, d = len(x), x - x.mean()
    skewness = np.mean(d**3) / x.std() ** 3
    kurtosis = np.mean(d**4) / x.var() ** 2

    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = -1 + math.sqrt(2 * (beta - 1))
    y = (
        skewness
        * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
        / math.sqrt(2 / (w2 - 1))
    )
    z1 = math.log(y + math.sqrt(y**2 + 1)) / math.sqrt(math.log(math.sqrt(w2)))
    kurtosis_std = math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    sqrt_beta1 = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    denominator = 1 + (kurtosis - 3 * (n - 1) / (n + 1)) / kurtosis_std * math.sqrt(
        2 / (a - 4)
    )
    z2 = (1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / denominator)) / math.sqrt(2 / (9 * a))
    k2 = z1**2 + z2**2

    result = index_by_first_column(
        delay_shape.delay_normality_test(spark, write_flights_with_delays(tmp_path, x))
    )
    expected = (n, skewness, kurtosis - 3, z1, z2, k2, math.exp(-k2 / 2))
    assert result["all"][1:] == pytest.approx(expected, rel=1e-9)


def test_normality_test_distinguishes_normal_sample_from_delays(
    spark, small_dir, tmp_path
):
    normal_sample = [
        round(NormalDist(0, 30).inv_cdf((rank + 0.5) / 2000)) for rank in range(2000)
    ]
    result = index_by_first_column(
        delay_shape.delay_normality_test(
            spark, write_flights_with_delays(tmp_path, normal_sample)
        )
    )
    assert result["all"].p_value > 0.9
    assert rows(delay_shape.delay_normality_test(spark, small_dir), "p_value") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize(
    "delays", [[], [5.0], [7.0] * 20 + [None]], ids=["none", "one", "equal"]
)
@pytest.mark.parametrize(
    "job",
    [
        delay_shape.delay_normality_test,
        delay_shape.fit_delay_lognormal,
        delay_shape.lognormal_ks_test,
    ],
)
def test_empty_or_constant_input_returns_null_statistics(spark, tmp_path, job, delays):
    result = rows(job(spark, write_flights_with_delays(tmp_path, delays)))
    assert [row[0] for row in result] == ["all", "trimmed"]
    assert all(row[1] is not None and set(row[2:]) == {None} for row in result)


def test_histogram_bin_edges(spark, tmp_path):
    def get_nonempty_bins(name, delays):
        bins = delay_shape.delay_histogram(
            spark, write_flights_with_delays(tmp_path / name, delays), n_bins=4
        )
        return rows(bins.where("population = 'all' AND n > 0"), "bin", "bin_low", "n")

    assert get_nonempty_bins("spread", [0.0, 2.0, 7.0, 8.0]) == [
        (0, 0, 1),
        (1, 2, 1),
        (3, 6, 2),
    ]
    assert get_nonempty_bins("equal", [3.0, 3.0]) == [(2, 3, 2)]


def test_lognormal_fit_and_ks_test_match_brute_force(spark, messy_dir):
    populations = brute_force.read_delay_populations(messy_dir)
    fits = index_by_first_column(delay_shape.fit_delay_lognormal(spark, messy_dir))
    ks_results = index_by_first_column(delay_shape.lognormal_ks_test(spark, messy_dir))
    sample = np.sort(populations["trimmed"])
    ecdf = np.arange(len(sample) + 1) / len(sample)
    for name, values in populations.items():
        fit = brute_force.fit_lognormal(values)
        assert fits[name][1:] == pytest.approx((len(values), *fit.values()), rel=1e-5)
        normal_dist = NormalDist(math.log(fit["scale"]), fit["shape"])
        cdf = np.array(
            [normal_dist.cdf(math.log(value - fit["loc"])) for value in sample]
        )
        ks_statistic = max((ecdf[1:] - cdf).max(), (cdf - ecdf[:-1]).max())
        assert ks_results[name][1:3] == pytest.approx(
            (len(sample), ks_statistic), rel=1e-5
        )
        assert 0 <= ks_results[name].p_value < 1e-6


def test_lognormal_loc_can_reach_either_search_bound(spark, tmp_path):
    def fit_loc(name, delays):
        fits = delay_shape.fit_delay_lognormal(
            spark, write_flights_with_delays(tmp_path / name, delays)
        )
        return index_by_first_column(fits)["all"].loc

    assert fit_loc(
        "left-skewed", [0, 6, 8, 9, 9, 10, 10, 10] + [9] * 20
    ) == pytest.approx(-100_000)
    assert fit_loc("piled-up", [0] * 20 + [1, 50]) == pytest.approx(-0.01)


def test_normalizer_matches_brute_force_and_is_reused(
    spark, messy_dir, tmp_path, monkeypatch
):
    delays = brute_force.read_arrival_delays(messy_dir)
    expected = brute_force.PowerTransform(delays)
    fitted = delay_shape.fit_label_normalizer(spark, messy_dir, str(tmp_path)).first()
    assert fitted[:2] == pytest.approx((len(delays), expected.power), abs=1e-7)
    assert fitted[2:] == pytest.approx((expected.mean, expected.std), rel=1e-6)

    monkeypatch.setattr(
        Normalized, "fit", lambda *_: pytest.fail("The saved fit must be used.")
    )
    labels = delay_shape.normalize_delay_labels(
        spark, messy_dir, str(tmp_path)
    ).toPandas()
    np.testing.assert_array_equal(labels.restored_delay, labels.arr_delay)
    moments = labels.normalized_delay.mean(), labels.normalized_delay.std(ddof=0)
    assert moments == pytest.approx((0, 1), abs=1e-9)

    bins = delay_shape.normalized_delay_histogram(spark, messy_dir, str(tmp_path))
    counts, edges = np.histogram(labels.normalized_delay.dropna(), 100)
    actual = rows(bins.where("population = 'all'"), "bin_low", "n")
    np.testing.assert_allclose(actual, np.c_[edges[:-1], counts])


def test_normalizing_constant_delays_returns_nulls(spark, tmp_path):
    data_dir = write_flights_with_delays(tmp_path, [4.0, 4.0])
    assert rows(delay_shape.fit_label_normalizer(spark, data_dir)) == [
        (2, None, None, None)
    ]
    assert rows(delay_shape.normalize_delay_labels(spark, data_dir))[0] == (
        0,
        4,
        None,
        None,
    )


@pytest.mark.parametrize(
    "tables", ["tiny_dir", "messy_dir", "awkward_dir", "empty_dir"]
)
def test_anova_and_rank_sums_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    anova = delay_patterns.monthly_delay_anova(spark, data_dir)
    assert_matches_sql(
        anova.drop("p_value"), data_dir, delay_patterns_sql.MONTHLY_VARIANCE_RATIO
    )
    rank_sums = weather_effects.weather_rank_sum_tests(spark, data_dir)
    assert_matches_sql(
        rank_sums.drop("p_value"), data_dir, weather_effects_sql.WEATHER_RANK_SUMS
    )
    for z, p_value in rows(rank_sums, "z", "p_value"):
        expected = None if z is None else math.erfc(abs(z) / math.sqrt(2))
        assert p_value == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "months, expected",
    [
        ([(1, 2, 3), (2, 3, 4), (3, 4, 5)], (9, 3, 3, 0.125, 1, 1)),
        ([(1, 1), (2, 2)], (4, 2, None, None, 1, 0)),
        ([(1, 2, None)], (2, 1, None, None, None, None)),
    ],
)
def test_anova_matches_known_values(spark, tmp_path, months, expected):
    observations = [
        (month, delay) for month, delays in enumerate(months, 1) for delay in delays
    ]
    base_date = samples.make_flight(0)["fl_date"]
    flights = [
        samples.make_flight(id, fl_date=base_date.replace(month=month), arr_delay=delay)
        for id, (month, delay) in enumerate(observations)
    ]
    data_dir = samples.write_tables(tmp_path, flights=flights)
    assert delay_patterns.monthly_delay_anova(spark, data_dir).first()[
        :
    ] == pytest.approx(expected)


def test_rank_sums_match_known_values(spark):
    values = [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6), ("c", None)]
    counts = count_values(
        create_literal_df(spark, values, "kind string, x double"), "x", ["kind"]
    )
    first_pair, *other_pairs = rows(rank_sum_tests(counts, [], "kind", "abc"))
    assert first_pair == pytest.approx(("a", "b", 3, 3, 6, -1.963961, 0.0495346))
    assert [row[2:] for row in other_pairs] == [(3, 0, None, None, None)] * 2


def test_correlation_is_null_for_constant_or_all_null_feature(spark):
    ids = spark.range(100, numPartitions=7)
    df = ids.selectExpr("id", "0.1D AS flat", "-3 * id AS down", "int(NULL) AS none")
    assert rows(label_correlations(df, ["flat", "down", "none"], "id")) == [
        ("down", 100, pytest.approx(-1)),
        ("flat", 100, None),
        ("none", 0, None),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_profile_is_exact_when_all_values_are_distinct(spark):
    values = 1e9 + np.random.default_rng(5).normal(size=1002)
    profile = profile_numeric_columns(
        create_literal_df(spark, zip(values), "x double"), ["x"]
    ).first()
    assert profile.std_value == pytest.approx(values.std(ddof=1))
    assert profile[5:] == pytest.approx(
        tuple(np.quantile(values, np.linspace(0, 1, 5))), rel=1e-15
    )


def test_approx_quartiles_are_within_rank_error(spark, messy_dir):
    flights = brute_force.query(messy_dir, "FROM flights WHERE arr_delay IS NOT NULL")
    groups = {
        (column, category): np.sort(delays)
        for column in ("origin", "dest", "op_unique_carrier", "tail_num")
        for category, delays in flights.groupby(column).arr_delay
    }
    estimates = profiles.approx_group_delay_quantiles(spark, messy_dir).collect()
    assert len(estimates) == len(groups)
    for column, category, n, min_delay, *quartiles, max_delay in estimates:
        delays = groups[column, category]
        assert (n, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        assert quartiles == sorted(quartiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = np.flatnonzero(delays == estimate) + 1
            assert abs(ranks - probability * n).min() <= 0.01 * n + 1


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = index_by_first_column(profiles.approx_distinct_lookups(spark, data_dir))
    exact_counts = run_sql(data_dir, profiles_sql.EXACT_DISTINCT_LOOKUPS).to_pylist()
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["period"]]
        assert estimate.n_flights == expected["n_flights"]
        for column in ("n_city_dates", "n_routes", "n_aircraft"):
            assert (
                abs(estimate[column] - expected[column]) <= 0.05 * expected[column] + 2
            )
