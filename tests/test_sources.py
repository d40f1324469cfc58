"""Test CSV I/O, line numbering, staging and restartable tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from latewing.sources import schemas, staging, storage
from latewing.sources.csv_files import read_csv, write_csv
from latewing.sources.restartable import AppendTable, KeyedTable
from latewing.sources.staging import stage
from latewing.sources.tables import create_literal_df, read_flights, read_table
from latewing.sources.text_lines import read_numbered_lines
from tests import samples
from tests.comparing import rows

KEY_VALUE_SCHEMA = schemas.build_schema(key=StringType(), value=IntegerType())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "",
        None,
        "two\nlines",
        "\r",
        "back\\",
        "#1",
        "légère",
    ]
    df = create_literal_df(
        spark, [("A", date(2019, 1, 1), t) for t in texts], schemas.DAILY_WEATHER_SCHEMA
    )
    path = str(tmp_path / "days")
    write_csv(df.coalesce(1), path)
    assert rows(
        read_csv(spark, path, schemas.DAILY_WEATHER_SCHEMA, multiline=True)
    ) == rows(df)


def test_csv_round_trip_preserves_microseconds_and_dst_gap_timestamps(spark, tmp_path):
    dst_gap_event = samples.make_weather_event("2019-03-10 02:30:00.000123", None)
    events = samples.table(spark, "weather_events", [dst_gap_event])
    write_csv(events, str(tmp_path / "weather_events.csv"))
    reloaded = read_table(spark, str(tmp_path), "weather_events")
    assert rows(reloaded) == rows(events)
    assert reloaded.first().start_time_utc == datetime(2019, 3, 10, 2, 30, 0, 123)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "flights.csv").write_text(
        "remarks,arr_delay,mkt_carrier_fl_num,fl_date\n"
        "x,NaN,12.0,2019-01-02 00:00:00\n"
        "y,-3.0,oops,2019-01-03\n"
    )
    flights = read_flights(spark, str(tmp_path))
    assert flights.dtypes == samples.table(spark, "flights", []).dtypes
    assert rows(
        flights, "id", "fl_date", "mkt_carrier_fl_num", "arr_delay", "origin"
    ) == [
        (0, date(2019, 1, 2), 12, None, None),
        (1, date(2019, 1, 3), None, -3.0, None),
    ]


def test_shards_exported_by_pandas_read_as_one_table(spark, tmp_path):
    shard_dir = tmp_path / "daily_weather.csv"
    shard_dir.mkdir()
    for day in (1, 2):
        line = f'0,"Aa/Bb, XY",2019-01-0{day},"Rain, Overcast"'
        (shard_dir / f"{day}.csv").write_text(f",city,date,conditions\r\n{line}\r\n")
    expected = [("Aa/Bb, XY", date(2019, 1, day), "Rain, Overcast") for day in (1, 2)]
    assert rows(read_table(spark, str(tmp_path), "daily_weather")) == expected


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,value\nx,1\n")
    (tmp_path / "b.csv").write_text("value,key\n2,y\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, setting):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 301)]
    input_dir = tmp_path / "new files"
    (input_dir / "pieces.csv").mkdir(parents=True)
    (input_dir / "a b+100%.csv").write_text("\r\n".join(lines))
    (input_dir / "pieces.csv" / "01").write_text("\n".join(lines[:100]) + "\n")
    (input_dir / "pieces.csv" / "02").write_text("\n".join(lines[100:]) + "\n")
    setting("spark.sql.files.maxPartitionBytes", "512")
    names = ("a b+100%.csv", "pieces.csv")
    expected = [
        (name, number, line) for name in names for number, line in enumerate(lines, 1)
    ]
    assert rows(read_numbered_lines(spark, str(input_dir))) == expected


def test_staging_reports_row_count_and_byte_size(spark):
    table = stage(
        create_literal_df(spark, [("é" * 500, 1), (None, 2)], KEY_VALUE_SCHEMA)
    )
    assert (table.n_rows, table.rows.count()) == (2, 2)
    assert 1000 < table.n_bytes < 1100
    assert all(
        storage.get_shared_folder(spark) in file for file in table.rows.inputFiles()
    )


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "note.json")
    storage.write_text(spark, path, "légère")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, path, "other")
    assert storage.read_text(spark, path) == "légère"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_or_uncommitted_write_adds_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not table.exists() and rows(table.read()) == []
    batch = create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.append(batch)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            batch.repartition(2).withColumn(
                "value", F.raise_error("stopped").cast("int")
            )
        )
    no_marker_writer = batch.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "0000000007-rows-unfinished"))
    table.append(create_literal_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    table.upsert(create_literal_df(spark, [("a", 0), ("b", 0)], KEY_VALUE_SCHEMA))
    initial_df = table.read()
    for value in (1, 2, 3, 4, None):
        table.upsert(
            create_literal_df(
                spark, [("b", value), (f"c{value}", value)], KEY_VALUE_SCHEMA
            )
        )
    inserted_rows = [(f"c{value}", value) for value in (1, 2, 3, 4, None)]
    assert rows(table.read()) == [("a", 0), ("b", None), *inserted_rows]
    assert rows(initial_df) == [("a", 0), ("b", 0)]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2


@pytest.mark.parametrize("n_columns, is_cached", [(30, True), (80, False)])
def test_wide_dataframes_use_temporary_files_instead_of_cache(
    spark, n_columns, is_cached
):
    df = spark.range(50).selectExpr(
        *(f"id / {n + 1} AS c{n}" for n in range(n_columns))
    )
    expected = sorted(df.collect())
    with staging.kept(df) as persisted_df:
        files = persisted_df.inputFiles()
        staged = staging.stage(persisted_df)
        assert (df.is_cached, bool(files)) == (is_cached, not is_cached)
    assert not df.is_cached and not any(storage.exists(spark, path) for path in files)
    assert sorted(staged.rows.collect()) == expected
