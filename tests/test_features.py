"""Test feature steps on hand-computed cases, along with their underlying joins and rankings."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewing.features.history import GroupMean, GroupStats, Traffic
from latewing.features.indicators import NamedIndicators, OneHot
from latewing.features.scaling import Powers, Scale
from latewing.features.weather import EventWeather
from latewing.operators.lookup import join_lookup
from latewing.operators.moments import collect_moments
from latewing.operators.ranking import with_running_totals
from latewing.plans import features
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df
from tests import samples
from tests.comparing import get_physical_plan, rows


@pytest.fixture
def history(spark):
    delays = [("A", 0), ("A", 10), ("A", 20), ("B", 50)]
    return create_literal_df(spark, delays, "key string, arr_delay double")


@pytest.fixture
def batch(spark):
    return create_literal_df(spark, zip([None, "A", "B", "C"]), "key string")


def test_unseen_groups_fall_back_to_global_statistics(history, batch):
    assert rows(GroupStats(("key",)).fit(history).transform(batch)) == [
        pytest.approx((None, 20, 15, 10, 0, 50)),
        pytest.approx(("A", 10, 10, 10, 0, 20)),
        pytest.approx(("B", 50, 50, 10, 50, 50)),
        pytest.approx(("C", 20, 15, 10, 0, 50)),
    ]


def test_group_mean_encodes_only_most_frequent_groups(history, batch):
    encoded = GroupMean(("key",), limit=1).fit(history).transform(batch)
    assert encoded.columns == ["key", "key_mean", "has_key_mean"]
    assert rows(encoded) == [(None, 20, 0), ("A", 10, 1), ("B", 20, 0), ("C", 20, 0)]


def test_traffic_counts_each_direction_separately(spark):
    outbound = samples.make_flight(1)
    inbound = samples.make_flight(2, origin="BBB", dest="AAA")
    traffic = Traffic().fit(samples.table(spark, "flights", [outbound, outbound]))
    encoded = traffic.transform(samples.table(spark, "flights", [outbound, inbound]))
    assert rows(encoded, "id", "outbound_flights", "inbound_flights") == [
        (1, 2, 2),
        (2, 0, 0),
    ]


def test_scaling_uses_training_values_only(spark):
    schema = "a double, flat double, gap double, none double"
    train_rows = [(1, 0.1, 0, None), (2, 0.1, None, None), (3, 0.1, 6, None)]
    train_df = create_literal_df(spark, train_rows, schema)
    test_df = create_literal_df(spark, [(3, 9, 6, 5), (None, None, None, None)], schema)
    columns = tuple(train_df.columns)
    assert rows(Scale(columns).fit(train_df).transform(test_df)) == [
        (0, 0, 0, 0),
        pytest.approx((1.224745, 0, 1.224745, 0)),
    ]
    imputed = Scale(columns, unscaled=columns).fit(train_df).transform(test_df)
    assert rows(imputed) == [pytest.approx((2, 0.1, 3, 0)), (3, 9, 6, 5)]


def test_powers_use_standardized_values(spark):
    powers = Powers(("x",), degree=3).fit(
        create_literal_df(spark, zip([0, 2]), "x int")
    )
    result = powers.transform(create_literal_df(spark, zip([-1]), "x int")).first()
    assert result.asDict() == {"x": -1, "x_1": -2, "x_2": 4, "x_3": -8}


def test_one_hot_sorts_numbers_by_value_and_groups_rare_categories(spark):
    schema = "hour int, pair string"
    train_df = create_literal_df(
        spark, [(10, "a"), (9, "a"), (9, "b"), (None, "Other")], schema
    )
    encoder = OneHot(("hour", "pair"), {"pair": 1}).fit(train_df)
    assert rows(encoder.vocabulary(), "slot", "indicator_name", "n_train") == [
        (0, "hour_9", 2),
        (1, "hour_10", 1),
        (2, "pair_Other", 2),
        (3, "pair_a", 2),
    ]
    test_df = create_literal_df(spark, [(None, "a"), (10, "b"), (11, "z")], schema)
    assert [row[2:] for row in rows(encoder.transform(test_df))] == [
        (None, 3),
        (1, 2),
        (None, 2),
    ]


def test_named_indicators_resolve_column_name_collisions(spark):
    values = ["AA", "aa", "id", "St. A, B", None]
    df = create_literal_df(spark, enumerate(values), "id int, kind string")
    encoded = NamedIndicators("kind", replace=True).fit(df).transform(df)
    assert encoded.columns == ["id", "AA", "St. A, B", "aa_2", "id_2"]
    assert [row.index(1, 1) for row in rows(encoded)[:4]] == [1, 3, 4, 2]
    assert rows(encoded)[4] == (4, 0, 0, 0, 0)
    with pytest.raises(ValueError, match="more than 3 values"):
        NamedIndicators("kind", max_columns=3).fit(df)


def test_carrier_indicators_decode_to_original_carriers(spark, messy_dir):
    expected = {
        row["id"]: row["op_unique_carrier"]
        for row in samples.read_rows(messy_dir, "flights")
    }
    result = (
        features.carrier_indicator_table(spark, messy_dir).toPandas().set_index("id")
    )
    indicators = result[sorted(set(expected.values()))]
    assert "op_unique_carrier" not in result and (indicators.sum(axis=1) == 1).all()
    assert indicators.idxmax(axis=1).to_dict() == expected


def test_schedule_indicators_use_training_categories_only(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        flights=[
            samples.make_flight(id, op_unique_carrier=code)
            for id, code in enumerate("HBA")
        ],
        flight_schedule=[samples.planned(op_unique_carrier=code) for code in "BBH"],
    )
    result = features.schedule_indicator_table(spark, data_dir)
    assert result.columns[-2:] == ["op_unique_carrier_A", "op_unique_carrier_B"]
    assert [row[-3:] for row in rows(result)] == [("B", 0, 1), ("B", 0, 1), ("H", 0, 0)]


def test_weather_features_report_missing_table(spark):
    with pytest.raises(ValueError, match="weather_events"):
        EventWeather().transform(samples.table(spark, "flights", []))


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = stage(spark.range(10).selectExpr("id", "-id AS value"))
    plan = get_physical_plan(
        join_lookup(spark.range(100), lookup, on=["id"], take=["value"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_large_lookup_spreads_hot_key_across_partitions(spark, setting, hot_key):
    setting("spark.sql.adaptive.enabled", "false")
    facts = spark.range(9000).selectExpr(
        "id", f"int(if(id % 3 = 0, {hot_key}, id)) AS key"
    )
    lookup = stage(spark.range(5000).selectExpr("id AS key", "-id AS value"))
    joined = join_lookup(facts, lookup, on=["key"], take=["value"])
    assert rows(joined) == rows(facts.selectExpr("*", "if(key < 5000, -key, NULL)"))
    hot_rows_by_partition = (
        joined.withColumn("task", F.spark_partition_id())
        .where("id % 3 = 0")
        .groupBy("task")
    )
    assert max(n for _, n in hot_rows_by_partition.count().collect()) < 3000 * 0.6


@pytest.mark.usefixtures("nothing_is_small")
def test_running_totals_carry_across_slices(spark):
    df = spark.range(1500).selectExpr("id", "id % 7 = 0 AS rare", "id % 5 AS amount")
    totals = with_running_totals(df, [F.desc("id")], ["rare"], total=F.col("amount"))
    expected = df.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY rare ORDER BY id DESC)"
    )
    assert rows(totals) == rows(expected)
    assert "_slice" in get_physical_plan(totals)


def test_sparse_slot_moments_match_dense_indicators(spark):
    df = spark.range(0, 200, 1, 3).selectExpr(
        "int(id % 2) - 1 AS part",
        "sin(id) AS x",
        "3 + id % 4 AS a",
        "nullif(id % 4, 3) AS b",
    )
    moments = collect_moments(df, ["x"], "part", ["a", "b"], n_slots=7)
    for part in (-1, 0):
        part_rows = rows(df.where(df.part == part), "x", "a", "b")
        dense = np.array(
            [[1, x, *(slot in (a, b) for slot in range(7))] for x, a, b in part_rows]
        )
        np.testing.assert_allclose(moments[part].products, dense.T @ dense, atol=1e-12)


def test_large_history_join_shuffles_flights_before_adding_features(
    spark, tmp_path, monkeypatch
):
    flights = [
        samples.make_flight(
            n, fl_date=date(2019, 1 + n % 3, 1), tail_num=f"N{n // 3}", arr_delay=n % 11
        )
        for n in range(300)
    ]
    data_dir = samples.write_tables(tmp_path, flights=flights)
    broadcast_rows = rows(features.prior_delay_features(spark, data_dir))
    monkeypatch.setattr("latewing.operators.lookup.BROADCAST_MAX_BYTES", 1000)
    shuffled_df = features.prior_delay_features(spark, data_dir)
    _, pre_shuffle_plan = get_physical_plan(shuffled_df).split(
        "Exchange hashpartitioning(tail_num"
    )
    assert "_prior_" not in pre_shuffle_plan
    assert rows(shuffled_df) == broadcast_rows
