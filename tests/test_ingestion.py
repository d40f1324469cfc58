"""Tests for flight file ingestion, train/test splitting and sampling."""

import math
from collections import Counter
from datetime import datetime

import pytest

from latewing.operators import cleaning, sampling
from latewing.operators.deliveries import FlightLoader, audit_lines
from latewing.plans import ingestion
from latewing.sources import schemas
from latewing.sources.csv_files import read_csv
from latewing.sources.tables import read_flights
from latewing.sources.text_lines import read_numbered_lines
from tests import samples
from tests.comparing import assert_same_table, rows

# Synthetic input file: two valid flights, followed by lines with one error each.
SAMPLE_CSV = """\
dest,origin,crs_arr_time,crs_dep_time,fl_date,origin_city_name,distance
BBB,AAA,2400,5,2019-01-01 00:00:00,"A ""x"", AA",12.0
BBB,AAA,0130,2330,2019-01-01,,NaN

BBB,AAA,2400,5,2019-01-01,"A, AA
BBB,AAA,2400,5,2019-01-01,A,1,extra
dest,origin,crs_arr_time,crs_dep_time,fl_date,origin_city_name,distance
BBB,AAA,2400,5,2019-02-30,A,1
BBB,AAA,1260,5,2019-01-01,A,1
"",AAA,2400,5,2019-01-01,A,1
"""


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "one.csv").write_text(SAMPLE_CSV)
    return input_dir


def test_valid_lines_are_parsed_and_invalid_lines_quarantined(
    spark, delivery, tmp_path
):
    loaded_df = ingestion.ingest_flight_files(spark, str(delivery), str(tmp_path))
    columns = ("line_no", "id", "origin_city_name", "distance", "fl_date_crs_arr_time")
    assert rows(loaded_df, *columns) == [
        (2, None, 'A "x", AA', 12.0, datetime(2019, 1, 2)),
        (3, None, None, None, datetime(2019, 1, 1, 1, 30)),
    ]
    loader = FlightLoader(spark, str(tmp_path))
    assert set(schemas.FLIGHTS_SCHEMA.names) <= set(loader.flights.read().columns)
    reasons = [
        "blank",
        "bad_shape",
        "bad_shape",
        "bad_date",
        "bad_date",
        "bad_time",
        "no_airport",
    ]
    rejected = zip(range(4, 11), reasons, SAMPLE_CSV.splitlines()[3:], strict=True)
    assert rows(loader.quarantine.read()) == [("one.csv", *line) for line in rejected]


def test_audit_accounts_for_every_line(spark, delivery):
    lines_df = read_numbered_lines(spark, str(delivery))
    duplicated_df = lines_df.union(lines_df.where("line_no <= 2"))
    assert rows(audit_lines(duplicated_df)) == [
        ("one.csv", False, 2, 9, 1, 2, 2, 1, 1, 2)
    ]
    no_header_df = lines_df.where("line_no > 1")
    assert rows(audit_lines(no_header_df)) == [
        ("one.csv", False, 0, 9, 1, 8, 0, 0, 0, 0)
    ]


def test_rerun_after_interrupted_load_creates_no_duplicates(
    spark, delivery, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    failing_loader = FlightLoader(spark, str(tmp_path))
    monkeypatch.setattr(failing_loader.quarantine, "append", interrupt)
    with pytest.raises(InterruptedError):
        failing_loader.load_files(str(delivery))

    (delivery / "two.csv").write_text(SAMPLE_CSV)
    loaded_df = ingestion.ingest_flight_files(spark, str(delivery), str(tmp_path))
    expected = [
        (name, line_no) for name in ("one.csv", "two.csv") for line_no in (2, 3)
    ]
    assert rows(loaded_df, "file_name", "line_no") == expected
    assert FlightLoader(spark, str(tmp_path)).quarantine.read().count() == 14


def test_incremental_load_reads_only_new_and_changed_files(
    spark, delivery, tmp_path, monkeypatch
):
    store_calls = []
    original_store = FlightLoader._store

    def store_spy(loader, lines_df, started_files):
        store_calls.append(
            ({name for (name,) in rows(lines_df, "file_name")}, started_files)
        )
        original_store(loader, lines_df, started_files)

    def ingest_and_count():
        return ingestion.ingest_flight_files(
            spark, str(delivery), str(tmp_path)
        ).count()

    monkeypatch.setattr(FlightLoader, "_store", store_spy)
    assert (ingest_and_count(), ingest_and_count()) == (2, 2)
    (delivery / "two [*].csv").write_text(SAMPLE_CSV)
    assert ingest_and_count() == 4
    (delivery / "one.csv").write_text(SAMPLE_CSV + "BBB,AAA,1,2,2019-01-02,A,1\n")
    assert ingest_and_count() == 5
    assert store_calls == [
        ({"one.csv"}, []),
        ({"two [*].csv"}, []),
        ({"one.csv"}, ["one.csv"]),
    ]


def test_train_test_split_is_unbiased_and_lossless(spark, messy_dir, tmp_path):
    split_pdf = ingestion.split_train_test(spark, messy_dir, str(tmp_path)).toPandas()
    split_pdf["month"], split_pdf["all"] = [day.month for day in split_pdf.fl_date], 0
    for key in ("all", "month", "origin_city_name"):
        for _, splits in split_pdf.groupby(key).side:
            assert (
                abs((splits == "test").sum() - 0.2 * len(splits))
                <= 2 * math.sqrt(len(splits)) + 1
            )
    written_df = read_csv(
        spark, [str(tmp_path / "train"), str(tmp_path / "test")], schemas.FLIGHTS_SCHEMA
    )
    assert_same_table(written_df.toArrow(), read_flights(spark, messy_dir).toArrow())


def test_split_is_stable_when_rows_are_added_or_repartitioned(spark, tiny_dir):
    flights_df = read_flights(spark, tiny_dir).select("id")
    _, before_df = sampling.random_split(flights_df.where("id < 500"), 0.2, seed=1)
    _, after_df = sampling.random_split(flights_df.repartition(7), 0.2, seed=1)
    _, reseeded_df = sampling.random_split(flights_df, 0.2, seed=2)
    assert (
        rows(before_df)
        == rows(after_df.where("id < 500"))
        != rows(reseeded_df.where("id < 500"))
    )


def test_missing_and_duplicate_flight_ids_fail_validation(spark):
    source_df = spark.range(3)
    with pytest.raises(RuntimeError, match="2 flights"):
        sampling.validate_same_flight_ids(
            source_df, source_df.selectExpr("least(id, 1) AS id")
        )


def test_sample_has_exact_size_and_is_deterministic_and_representative(
    spark, messy_dir
):
    sample = ingestion.sample_flights(spark, messy_dir).collect()
    flights_by_id = {row["id"]: row for row in samples.read_rows(messy_dir, "flights")}
    assert sorted(row.draw_no for row in sample) == list(range(1, 2001))
    assert len({row.id for row in sample}) == 2000
    assert all(row.arr_delay == flights_by_id[row.id]["arr_delay"] for row in sample)
    sample_counts = Counter(row.origin_city_name for row in sample)
    for city, n in Counter(
        row["origin_city_name"] for row in flights_by_id.values()
    ).items():
        assert abs(sample_counts[city] / 2000 - n / len(flights_by_id)) < 0.04
    resampled_df = sampling.draw_sample(
        read_flights(spark, messy_dir).repartition(5), 2000, 1234
    )
    assert rows(resampled_df, "draw_no", "id") == sorted(
        (row.draw_no, row.id) for row in sample
    )
    assert sampling.draw_sample(spark.range(3), 2000, 1234).count() == 3


def test_sample_is_unchanged_when_prefilter_returns_too_few_rows(spark, monkeypatch):
    expected = rows(sampling.draw_sample(spark.range(5000), 50, seed=1))
    monkeypatch.setattr(sampling, "_SPARE_DRAWS", -90)
    assert rows(sampling.draw_sample(spark.range(5000), 50, seed=1)) == expected


def test_column_selection_rejects_unknown_names_and_skips_identifiers(spark):
    flights_df = cleaning.select_pre_departure_columns(
        samples.table(spark, "flights", [])
    )
    numeric_cols = ["crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance"]
    assert cleaning.get_numeric_features(flights_df) == numeric_cols
    for selector in (cleaning.keep_columns, cleaning.drop_columns):
        with pytest.raises(ValueError, match="dep_delay"):
            selector(flights_df, ["origin", "dep_delay"])
