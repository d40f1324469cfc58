"""Test that streaming results are independent of batching, arrival order and restarts."""

import pyarrow.parquet as pq
import pytest

from latewing.models.recipe import DelayModel, Recipe
from latewing.plans import linear_models
from latewing.sources import storage
from latewing.sources.restartable import KeyedTable
from latewing.sources.schemas import TABLE_SCHEMAS
from latewing.streaming import jobs, jobs_sql
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_table, get_physical_plan


class FileStreamFixture:
    """A data directory that simulates a file stream by writing one table as three Parquet files."""

    def __init__(self, source_dir, data_dir, name):
        self.data_dir = str(data_dir)
        self._name = name
        self._target = data_dir / f"{name}.parquet"
        self._rows = samples.read_rows(source_dir, name)
        self._target.mkdir(parents=True)
        for static_table in TABLE_SCHEMAS.keys() - {name}:
            (data_dir / f"{static_table}.parquet").symlink_to(
                f"{source_dir}/{static_table}.parquet"
            )

    def deliver(self, file_index):
        rows = samples.make_arrow_table(self._name, self._rows[file_index::3])
        pq.write_table(rows, self._target / f"{file_index}.parquet")


@pytest.mark.parametrize(
    "job, table, sql, stop_after_writing",
    [
        (jobs.stream_route_delay_stats, "flights", jobs_sql.ROUTE_DELAY_STATS, True),
        (
            jobs.stream_airport_daily_delay,
            "flights",
            jobs_sql.AIRPORT_DAILY_DELAY,
            False,
        ),
        (
            jobs.stream_schedule_weather,
            "weather_events",
            jobs_sql.SCHEDULE_WEATHER,
            True,
        ),
        (
            jobs.stream_weather_fetch_status,
            "weather_responses",
            jobs_sql.WEATHER_FETCH_STATUS,
            True,
        ),
    ],
    ids=["routes", "airport_days", "schedule_weather", "fetch_status"],
)
def test_stream_recovers_from_failed_micro_batch(
    spark, messy_dir, tmp_path, monkeypatch, job, table, sql, stop_after_writing
):
    stream = FileStreamFixture(messy_dir, tmp_path / "data", table)
    output_dir = str(tmp_path / "out")
    stream.deliver(0)
    job(spark, stream.data_dir, output_dir)

    def fail_upsert(self, df):
        if stop_after_writing:
            self.append(df)
        raise InterruptedError("stopped for the test")

    stream.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        job(spark, stream.data_dir, output_dir)

    stream.deliver(2)
    assert_matches_sql(job(spark, stream.data_dir, output_dir), messy_dir, sql)
    assert_matches_sql(job(spark, stream.data_dir, output_dir), messy_dir, sql)


def test_schedule_slot_aggregates_weather_across_micro_batches(spark, tmp_path):
    event_specs = [("Dust", None), ("Fog", "Severe"), ("Rain", "Light")]
    events = [
        samples.make_weather_event(
            "2020-01-01 09:00",
            "2020-01-01 10:00",
            event_type=event_type,
            severity=severity,
        )
        for event_type, severity in event_specs
    ]
    source_dir = samples.write_tables(
        tmp_path / "source",
        flight_schedule=[samples.planned()] * 2,
        weather_events=events,
    )
    stream = FileStreamFixture(source_dir, tmp_path / "data", "weather_events")
    for file_index, expected in enumerate([(2, 0, 0, 0), (2, 1, 0, 3), (2, 1, 1, 3)]):
        stream.deliver(file_index)
        result_df = jobs.stream_schedule_weather(
            spark, stream.data_dir, str(tmp_path / "out")
        )
        assert result_df.select("n_flights", "fog", "rain", "severity").collect() == [
            expected
        ]


def test_streaming_predictions_match_batch_submission(
    spark, tiny_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    submission_df = linear_models.final_model_submission(
        spark, tiny_dir, model_dir=model_dir
    )
    monkeypatch.setattr(
        Recipe, "train", lambda *_: pytest.fail("The saved model must be used.")
    )
    stream = FileStreamFixture(tiny_dir, tmp_path / "data", "flight_schedule")
    for file_indices in ([], [2], [0, 1], []):
        for file_index in file_indices:
            stream.deliver(file_index)
        streamed_df = jobs.stream_score_schedule(
            spark, stream.data_dir, output_dir, model_dir
        )
    assert_same_table(streamed_df.toArrow(), submission_df.toArrow())


@pytest.mark.usefixtures("nothing_is_small")
def test_micro_batch_prunes_dates_salts_join_and_removes_temp_files(
    spark, tmp_path, monkeypatch
):
    data_dir = samples.write_tables(
        tmp_path,
        flights=[samples.make_flight(1)],
        flight_schedule=[
            samples.planned(mkt_carrier_fl_num=number) for number in range(99)
        ],
        weather_events=[
            samples.make_weather_event("2018-01-01 00:00", "2021-01-01 00:00")
        ],
    )
    recorded_calls = []
    original_predict = DelayModel.predict

    def predict_spy(model, batch_df, weather):
        predictions = original_predict(model, batch_df, weather)
        recorded_calls.append((weather.timeline(), get_physical_plan(predictions)))
        return predictions

    monkeypatch.setattr(DelayModel, "predict", predict_spy)
    assert jobs.stream_score_schedule(spark, data_dir).count() == 99
    [(timeline, plan)] = recorded_calls
    assert timeline.n_rows < 10 and "_salt" in plan
    assert not storage.exists(spark, timeline.rows.inputFiles()[0])
