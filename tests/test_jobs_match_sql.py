"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import re
from functools import partial

import pytest

from latewing.concurrency import run_concurrently
from latewing.plans import (
    delay_patterns,
    delay_patterns_sql,
    delay_shape,
    delay_shape_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    linear_models,
    linear_models_sql,
    profiles,
    profiles_sql,
    traffic,
    traffic_sql,
    weather,
    weather_effects,
    weather_effects_sql,
    weather_sql,
)
from latewing.sources.csv_files import write_csv
from latewing.sources.tables import read_table
from latewing.streaming import jobs as streams
from latewing.streaming import jobs_sql as streams_sql
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    ingestion.ingest_flight_lines: ingestion_sql.ACCEPTED_FLIGHT_LINES,
    ingestion.audit_flight_files: ingestion_sql.AUDIT_FLIGHT_FILES,
    ingestion.clean_training_flights: ingestion_sql.CLEAN_TRAINING_FLIGHTS,
    ingestion.late_flight_examples: ingestion_sql.LATE_FLIGHT_EXAMPLES,
    weather.select_weather_stations: weather_sql.SELECT_WEATHER_STATIONS,
    weather.prepare_weather_events: weather_sql.PREPARE_WEATHER_EVENTS,
    weather.airport_weather_spells: weather_sql.AIRPORT_WEATHER_SPELLS,
    weather.attach_event_weather: weather_sql.ATTACH_EVENT_WEATHER,
    weather.extract_daily_weather: weather_sql.EXTRACT_DAILY_WEATHER,
    weather.merge_daily_weather: weather_sql.MERGE_DAILY_WEATHER,
    weather.flights_with_daily_weather: weather_sql.FLIGHTS_WITH_DAILY_WEATHER,
    weather.attach_daily_weather: weather_sql.ATTACH_DAILY_WEATHER,
    features.schedule_time_features: features_sql.SCHEDULE_TIME_FEATURES,
    features.prior_delay_features: features_sql.PRIOR_DELAY_FEATURES,
    features.schedule_prior_delays: features_sql.SCHEDULE_PRIOR_DELAYS,
    features.route_mean_encoding: features_sql.ROUTE_MEAN_ENCODING,
    features.route_mean_trend: features_sql.ROUTE_MEAN_TREND,
    features.delay_by_route_mean: features_sql.DELAY_BY_ROUTE_MEAN,
    features.traffic_encoding: features_sql.TRAFFIC_ENCODING,
    features.group_stats_features: features_sql.GROUP_STATS_FEATURES,
    features.own_group_delay_stats: features_sql.OWN_GROUP_DELAY_STATS,
    features.feature_label_correlations: features_sql.FEATURE_LABEL_CORRELATIONS,
    features.final_feature_table: features_sql.FINAL_FEATURE_TABLE,
    features.one_hot_vocabulary: features_sql.ONE_HOT_VOCABULARY,
    features.one_hot_features: features_sql.ONE_HOT_FEATURES,
    features.category_gaps: features_sql.CATEGORY_GAPS,
    linear_models.distance_baseline_model: linear_models_sql.DISTANCE_BASELINE_MODEL,
    linear_models.late_only_distance_model: linear_models_sql.LATE_ONLY_DISTANCE_MODEL,
    evaluation.score_predictions: evaluation_sql.SCORE_PREDICTIONS,
    evaluation.median_baseline: evaluation_sql.MEDIAN_BASELINE,
    delay_shape.delay_distribution_summary: delay_shape_sql.DELAY_DISTRIBUTION_SUMMARY,
    delay_shape.delay_histogram: delay_shape_sql.DELAY_HISTOGRAM,
    delay_shape.delay_qq_table: delay_shape_sql.DELAY_QQ_TABLE,
    delay_patterns.monthly_delay: delay_patterns_sql.MONTHLY_DELAY,
    delay_patterns.taxi_and_delay_by_hour: delay_patterns_sql.TAXI_AND_DELAY_BY_HOUR,
    delay_patterns.traffic_trends: delay_patterns_sql.TRAFFIC_TRENDS,
    delay_patterns.delay_origin_and_recovery: delay_patterns_sql.DELAY_ORIGIN_AND_RECOVERY,
    delay_patterns.speed_vs_departure_delay: delay_patterns_sql.SPEED_VS_DEPARTURE_DELAY,
    delay_patterns.takeoff_hours_by_haul: delay_patterns_sql.TAKEOFF_HOURS_BY_HAUL,
    weather_effects.weather_class_box_stats: weather_effects_sql.WEATHER_CLASS_BOX_STATS,
    weather_effects.delay_by_event_severity: weather_effects_sql.DELAY_BY_EVENT_SEVERITY,
    weather_effects.delay_density_by_severity: weather_effects_sql.DELAY_DENSITY_BY_SEVERITY,
    traffic.states_covering_half: traffic_sql.STATES_COVERING_HALF,
    traffic.busiest_airports: traffic_sql.BUSIEST_AIRPORTS,
    traffic.carrier_comparison: traffic_sql.CARRIER_COMPARISON,
    traffic.fuel_efficiency_vs_delay: traffic_sql.FUEL_EFFICIENCY_VS_DELAY,
    traffic.top_routes_report: traffic_sql.TOP_ROUTES_REPORT,
    traffic.approx_top_routes: traffic_sql.MOST_FLOWN_ROUTES,
    profiles.profile_flight_columns: profiles_sql.PROFILE_FLIGHT_COLUMNS,
    profiles.category_value_counts: profiles_sql.CATEGORY_VALUE_COUNTS,
    profiles.input_coverage: profiles_sql.INPUT_COVERAGE,
    streams.stream_schedule_weather: streams_sql.SCHEDULE_WEATHER,
    streams.stream_route_delay_stats: streams_sql.ROUTE_DELAY_STATS,
    streams.stream_airport_daily_delay: streams_sql.AIRPORT_DAILY_DELAY,
    streams.stream_weather_fetch_status: streams_sql.WEATHER_FETCH_STATUS,
}

JOBS_REQUIRING_TRAINING_DATA = (
    linear_models.distance_baseline_model,
    linear_models.late_only_distance_model,
)

JOIN_OR_RANK_JOBS = (
    ingestion.audit_flight_files,
    weather.attach_event_weather,
    weather.attach_daily_weather,
    features.prior_delay_features,
    features.route_mean_encoding,
    features.traffic_encoding,
    features.group_stats_features,
    features.one_hot_features,
    profiles.profile_flight_columns,
    profiles.category_value_counts,
    streams.stream_schedule_weather,
)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, small_dir, messy_dir, awkward_dir, empty_dir, job):
    def check_job(data_dir):
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, data_dir, SQL_BY_JOB[job])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )

    data_dirs = [small_dir, messy_dir, awkward_dir]
    if job not in JOBS_REQUIRING_TRAINING_DATA:
        data_dirs.append(empty_dir)
    run_concurrently(spark, [partial(check_job, data_dir) for data_dir in data_dirs])


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("job", JOIN_OR_RANK_JOBS)
def test_job_matches_sql_without_small_table_optimizations(spark, messy_dir, job):
    assert_matches_sql(job(spark, messy_dir), messy_dir, SQL_BY_JOB[job])


def test_jobs_match_sql_with_csv_inputs(spark, awkward_dir, tmp_path):
    for name in ("flights", "weather_events", "passengers", "fuel_consumption"):
        write_csv(read_table(spark, awkward_dir, name), str(tmp_path / f"{name}.csv"))
    for job in (weather.prepare_weather_events, traffic.carrier_comparison):
        assert_matches_sql(job(spark, str(tmp_path)), awkward_dir, SQL_BY_JOB[job])
