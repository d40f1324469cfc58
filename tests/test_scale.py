"""Test the performance and correctness properties that jobs rely on at cluster scale."""

import re

import pytest

from latewing.features.weather import EventWeather, Weather
from latewing.models.catalog import FINAL
from latewing.models.recipe import Recipe
from latewing.models.trees import Forest
from latewing.operators import lookup
from latewing.plans import (
    delay_patterns,
    features,
    ingestion,
    linear_models,
    traffic,
    weather,
)
from latewing.sources.staging import stage
from latewing.sources.tables import read_flights, read_schedule
from latewing.streaming import jobs as streams
from tests.comparing import assert_same_table, get_physical_plan, rows


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


def get_scanned_flight_columns(df) -> list[set[str]]:
    """Return the columns read by each scan of the flights table in the physical plan."""
    schemas = re.findall(
        r"flights\.parquet.*ReadSchema: struct<(.*)>", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_cleaning_filters_are_pushed_down(spark, tiny_dir):
    plan = get_physical_plan(ingestion.clean_training_flights(spark, tiny_dir))
    assert re.search(r"PushedFilters: \[(.*?)\]", plan)[1].count("IsNotNull") == 11
    assert "Exchange" not in plan


def test_jobs_prune_unused_columns(spark, tiny_dir):
    monthly_df = delay_patterns.monthly_delay(spark, tiny_dir)
    assert get_scanned_flight_columns(monthly_df) == [{"fl_date", "arr_delay"}]
    schedule_cols = {"id", "fl_date", "origin", "dest", "crs_dep_time", "crs_arr_time"}
    assert get_scanned_flight_columns(
        weather.attach_event_weather(spark, tiny_dir)
    ) == [schedule_cols]


@pytest.mark.parametrize(
    "job", [features.final_feature_table, features.one_hot_features]
)
def test_feature_jobs_use_one_scan_and_no_shuffle(spark, tiny_dir, setting, job):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    features_df = job(spark, tiny_dir)
    assert len(get_scanned_flight_columns(features_df)) == 1
    assert not re.search(r"\bExchange", get_physical_plan(features_df))


def test_top_n_avoids_global_sort(spark, tiny_dir):
    plan = get_physical_plan(traffic.top_routes_report(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_predictions_are_independent_of_join_strategy(spark, messy_dir, request):
    broadcast_result = linear_models.final_model_submission(spark, messy_dir).toArrow()
    request.getfixturevalue("nothing_is_small")
    assert_same_table(
        streams.stream_score_schedule(spark, messy_dir).toArrow(), broadcast_result
    )


@pytest.mark.parametrize("n_partitions, expected", [(8, [11]), (1000, [2, 1334])])
def test_salt_count_scales_with_key_frequency_and_partitions(
    spark, setting, n_partitions, expected
):
    setting("spark.sql.shuffle.partitions", str(n_partitions))
    key_exprs = ["if(id % 3 = 0, -1, id) AS a", "if(id < 12, -2, id) AS b"]
    fact_df = spark.range(0, 30_000, numPartitions=1).selectExpr(*key_exprs)
    assert rows(lookup.HotKeys(fact_df, [["a"], ["b"]]).salts, "_n_salts") == list(
        zip(expected)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_join_key_is_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_table = stage(spark.range(30_000).selectExpr("id AS key", "2 * id AS twice"))
    joined_df = lookup.join_lookup(fact_df, lookup_table, ["key"], ["twice"])
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (
        sorted(actual.id) == list(range(30_000))
        and (actual.twice == 2 * actual.key).all()
    )
    assert actual.task.value_counts(normalize=True).max() < 0.25


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job", [weather.attach_event_weather, weather.attach_daily_weather]
)
def test_hot_keys_are_counted_once_for_origin_and_dest(
    spark, tiny_dir, monkeypatch, job
):
    staged_dfs = []
    monkeypatch.setattr(lookup, "stage", lambda df: staged_dfs.append(df) or stage(df))
    job(spark, tiny_dir)
    assert len(staged_dfs) == 1


def test_pruning_weather_to_schedule_dates_preserves_features(spark, messy_dir):
    schedule = read_schedule(spark, messy_dir)
    pruned = Weather.read(spark, messy_dir).around(schedule)
    full = Weather.read(spark, messy_dir)
    assert pruned.timeline().n_rows < full.timeline().n_rows / 4
    assert full.around(schedule).timeline() is full.timeline()
    for rollover in (False, True):
        actual, expected = (
            EventWeather(source, rollover).transform(schedule)
            for source in (pruned, full)
        )
        assert rows(actual) == rows(expected)


def test_forest_is_deterministic_after_cache_eviction(spark, tiny_dir, monkeypatch):
    flights = read_flights(spark, tiny_dir)
    recipe = Recipe("forest", Forest(n_trees=5, max_depth=(3,)))
    expected = rows(recipe.train(flights).predict(flights), "id", "predicted_delay")
    original_grow = Forest._grow

    def evict_cache_and_grow(*args):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        return original_grow(*args)

    monkeypatch.setattr(Forest, "_grow", evict_cache_and_grow)
    assert (
        rows(recipe.train(flights).predict(flights), "id", "predicted_delay")
        == expected
    )


def test_training_releases_cache_and_prediction_avoids_python_udfs(spark, tiny_dir):
    weather_data = Weather.read(spark, tiny_dir)
    model = FINAL.train(read_flights(spark, tiny_dir), weather_data)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    plan = get_physical_plan(
        model.predict(read_schedule(spark, tiny_dir), weather_data)
    )
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_uses_partitioned_hash_join_without_sort(spark, monkeypatch):
    fact_df = spark.range(3000).selectExpr("id", "nullif(id % 1500, 7) AS key")
    lookup_table = stage(spark.range(1000).selectExpr("id AS key", "2 * id AS twice"))
    assert "Sort" not in get_physical_plan(
        lookup.join_lookup(fact_df, lookup_table, ["key"], ["twice"])
    )

    monkeypatch.setattr(lookup, "_HASHED_BYTES_PER_TASK", lookup_table.n_bytes // 20)
    joined_df = lookup.join_lookup(fact_df, lookup_table, ["key"], ["twice"])
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(joined_df)
    ) == ["20", "20"]
    expected = {key: 2 * key for key in range(1000) if key != 7}
    assert rows(joined_df, "id", "twice") == [
        (id, expected.get(id % 1500)) for id in range(3000)
    ]
