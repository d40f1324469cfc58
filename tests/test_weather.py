"""Test weather joins and weather table maintenance on handwritten and randomized cases."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from latewing.functions.weather import EVENT_TYPES
from latewing.operators import daily_weather, event_weather, lookup
from latewing.operators.event_weather import weather_timeline, with_event_weather
from latewing.plans import weather, weather_sql
from tests import samples
from tests.comparing import assert_matches_sql, get_physical_plan, rows
from tests.samples import make_weather_event, make_flight, make_weather_response


def get_origin_weather(spark, events, dep_times, flight_date=date(2019, 6, 1)):
    """Return (rain, fog, severity) at the origin for each HHMM departure time."""
    flights = [
        make_flight(id, fl_date=flight_date, crs_dep_time=time)
        for id, time in enumerate(dep_times)
    ]
    timeline = weather_timeline(samples.table(spark, "weather_events", events))
    enriched_df = with_event_weather(samples.table(spark, "flights", flights), timeline)
    return [row[1:] for row in rows(enriched_df, "id", "rain_o", "fog_o", "severity_o")]


def test_event_bounds_are_inclusive_and_overlaps_are_merged(spark):
    rain = make_weather_event("2019-06-01 10:00", "2019-06-01 11:00")
    fog = make_weather_event(
        "2019-06-01 11:00", "2019-06-01 12:00", event_type="FOG", severity="Severe"
    )
    actual = get_origin_weather(spark, [rain, rain, fog], [959, 1000, 1100, 1200, 1201])
    assert actual == [(0, 0, 0), (1, 0, 1), (1, 1, 3), (0, 1, 3), (0, 0, 0)]


def test_event_join_handles_subminute_and_midnight_boundaries(spark):
    events = [
        make_weather_event("2019-06-01 10:00:00.000001", "2019-06-01 10:01:59.999999"),
        make_weather_event("2019-06-01 12:00:10", "2019-06-01 12:00:50"),
        make_weather_event("2019-06-02 00:00", "2019-06-02 00:00"),
    ]
    actual = get_origin_weather(spark, events, [1000, 1001, 1002, 1200, 1201, 0, 2400])
    assert [rain for rain, _, _ in actual] == [0, 1, 0, 0, 0, 0, 1]


def test_interval_inverted_by_dst_matches_no_flights(spark):
    inverted_event = make_weather_event(
        "2019-11-03 05:50", "2019-11-03 06:10", time_zone="US/Eastern"
    )
    actual = get_origin_weather(
        spark, [inverted_event], [110, 130, 150], date(2019, 11, 3)
    )
    assert actual == [(0, 0, 0)] * 3


def test_overlapping_events_merge_into_one_interval_per_day(spark):
    base_time = datetime(2019, 6, 1)
    starts = [base_time + timedelta(minutes=minute) for minute in range(2000)]
    events = [
        make_weather_event(str(start), str(start + timedelta(hours=3)))
        for start in starts
    ]
    assert weather_timeline(samples.table(spark, "weather_events", events)).n_rows == 2


def test_random_events_near_dst_transition_match_sql_join(spark, tmp_path):
    rng = random.Random(3)
    events, flights = [], []
    for _ in range(300):
        start = datetime(2019, 11, 1) + timedelta(seconds=30 * rng.randrange(12_000))
        duration = timedelta(seconds=30 * int(rng.expovariate(1 / 200) - 20))
        fields = {
            "iata_code": rng.choice(["AAA", "BBB", None]),
            "time_zone": rng.choice(
                ["US/Eastern", "America/Phoenix", "Asia/Kolkata", None]
            ),
            "event_type": rng.choice([*EVENT_TYPES, "Dust", None]),
            "severity": rng.choice(["Light", "Moderate", "Heavy", "heavy", None]),
        }
        events.append(make_weather_event(str(start), str(start + duration), **fields))
    for id in range(3000):
        dep_time, arr_time = (
            100 * (m // 60) + m % 60 for m in rng.sample(range(1441), 2)
        )
        flight_date = date(2019, 11, rng.randint(1, 4))
        flights.append(
            make_flight(
                id, fl_date=flight_date, crs_dep_time=dep_time, crs_arr_time=arr_time
            )
        )
    data_dir = samples.write_tables(tmp_path, flights=flights, weather_events=events)
    enriched_df = weather.attach_event_weather(spark, data_dir)
    assert_matches_sql(enriched_df, data_dir, weather_sql.ATTACH_EVENT_WEATHER)


def test_roll_overnight_joins_arrival_to_next_day_weather(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        flights=[make_flight(1, crs_dep_time=2300, crs_arr_time=100)],
        weather_events=[
            make_weather_event("2019-06-02 00:30", "2019-06-02 01:30", iata_code="BBB")
        ],
    )
    assert weather.attach_event_weather(spark, data_dir).first().rain_d == 0
    assert (
        weather.attach_event_weather(spark, data_dir, roll_overnight=True)
        .first()
        .rain_d
        == 1
    )


def day(city, conditions):
    return {"city": city, "obs_date": date(2019, 6, 1), "conditions": conditions}


def test_daily_weather_requires_origin_and_destination_match(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        flights=[make_flight(id, dest_city_name=city) for id, city in enumerate("XYZ")],
        daily_weather=[day("Aville, AA", "Rain"), day("X", "Haze"), day("Y", None)] * 2,
    )
    assert rows(weather.attach_daily_weather(spark, data_dir)) == [
        (0, "Rain", "Haze", "Rainy", "Unknown"),
        (1, "Rain", "Unknown", "Rainy", "Unknown"),
        (2, "Unknown", "Unknown", "Unknown", "Unknown"),
    ]


def test_lookups_are_complete_and_evenly_batched(spark, messy_dir):
    lookups_df = weather.plan_weather_lookups(spark, messy_dir)
    assert_matches_sql(
        lookups_df.drop("batch"), messy_dir, weather_sql.MISSING_CITY_DAYS
    )
    batch_sizes = dict(lookups_df.groupBy("batch").count().collect())
    assert sorted(batch_sizes) == [0, 1, 2, 3, 4]
    assert max(batch_sizes.values()) - min(batch_sizes.values()) <= 1


def test_extraction_writes_five_shards_with_headers(spark, small_dir, tmp_path):
    weather.extract_daily_weather(spark, small_dir, str(tmp_path))
    shards = (tmp_path / "daily_weather.csv").glob("part-*")
    headers = [shard.read_text().splitlines()[0] for shard in shards]
    assert headers == ["city,obs_date,conditions"] * 5


def test_daily_weather_merge_is_idempotent(spark, tmp_path):
    existing_weather = {"same": "Rain", "null": None, "old": "Rain", "lost": "Fog"}
    data_dir = samples.write_tables(
        tmp_path / "data",
        daily_weather=[
            day(city, conditions) for city, conditions in existing_weather.items()
        ],
        weather_responses=[
            make_weather_response(1, "Rain", city="same"),
            make_weather_response(2, "Snow", city="null"),
            make_weather_response(9, "Rain", city="old", hour=1),
            make_weather_response(3, "Snow", city="old", hour=2),
            make_weather_response(4, "Clear", city="old", hour=2),
            make_weather_response(5, "Overcast", city="old", hour=3, status_code=500),
            make_weather_response(6, "", city="lost"),
            make_weather_response(7, "", city="never"),
            make_weather_response(8, "Clear", city="new"),
        ],
    )
    expected = [
        ("lost", "Fog", "kept"),
        ("new", "Clear", "inserted"),
        ("null", "Snow", "updated"),
        ("old", "Clear", "updated"),
        ("same", "Rain", "kept"),
    ]
    for outcomes in (
        expected,
        [(city, conditions, "kept") for city, conditions, _ in expected],
    ):
        merged_df = weather.merge_daily_weather(spark, data_dir, str(tmp_path / "out"))
        assert rows(merged_df, "city", "conditions", "outcome") == outcomes


def test_crosstab_includes_all_type_and_severity_combinations(spark, messy_dir):
    events = samples.read_rows(messy_dir, "weather_events")
    counts = Counter((row["event_type"], row["severity"]) for row in events)
    event_types, severities = zip(
        *(key for key in counts if None not in key), strict=True
    )
    expected = [(t, s, counts[t, s]) for t in set(event_types) for s in set(severities)]
    assert rows(weather.event_type_severity_crosstab(spark, messy_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes, is_shuffled", [(10_000, False), (-1, True)])
def test_large_timeline_is_packed_without_changing_results(
    spark, tmp_path, monkeypatch, broadcast_bytes, is_shuffled
):
    rng = random.Random(3)
    base_time = datetime(1969, 12, 20)
    events = []
    for _ in range(500):
        start = base_time + timedelta(hours=rng.randrange(24 * 30))
        end = start + timedelta(minutes=rng.choice([0, 59, 60, 180]))
        fields = {"event_type": rng.choice(["Rain", "Fog", "Storm"])}
        fields["severity"] = rng.choice(["Light", "Severe", "Other", None])
        events.append(
            make_weather_event(
                str(start), str(end), iata_code=rng.choice(["AAA", "BBB"]), **fields
            )
        )
    days = [base_time.date() + timedelta(offset) for offset in range(-9, 40)]
    times = [0, 1, 59, 100, 101, 1159, 1200, 1201, 2300, 2359, 2400]
    flights = [
        make_flight(id, fl_date=day, crs_dep_time=time, crs_arr_time=time)
        for id, (day, time) in enumerate((day, time) for day in days for time in times)
    ]
    data_dir = samples.write_tables(tmp_path, flights=flights, weather_events=events)
    assert (
        weather_timeline(samples.table(spark, "weather_events", events)).n_bytes
        > 10_000
    )

    monkeypatch.setattr(lookup, "BROADCAST_MAX_BYTES", broadcast_bytes)
    monkeypatch.setattr(event_weather, "UNPACKED_MAX_BYTES", broadcast_bytes)
    enriched_df = weather.attach_event_weather(spark, data_dir)
    assert (
        "Exchange hashpartitioning" in get_physical_plan(enriched_df)
    ) == is_shuffled
    assert_matches_sql(enriched_df, data_dir, weather_sql.ATTACH_EVENT_WEATHER)


@pytest.mark.parametrize("broadcast_bytes, is_shuffled", [(10_000, False), (-1, True)])
def test_large_calendar_is_packed_without_changing_results(
    spark, tmp_path, monkeypatch, broadcast_bytes, is_shuffled
):
    rng = random.Random(3)
    cities = ["Aton, AA", "Beton, BB", "Ceton, CC"]
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-70, 130)]
    conditions = ["Clear", "Rain, Overcast", "Snow", "Unlisted", "", None]
    records = [
        {"city": city, "obs_date": day, "conditions": rng.choice(conditions)}
        for city, coverage in zip(cities, (1, 0.6))
        for day in days
        if rng.random() < coverage
    ]
    flights = [
        make_flight(id, fl_date=day, origin_city_name=cities[0], dest_city_name=city)
        for id, (day, city) in enumerate((day, city) for day in days for city in cities)
    ]
    data_dir = samples.write_tables(
        tmp_path, flights=flights, daily_weather=records + records[:9]
    )
    weather_df = samples.table(spark, "daily_weather", records)
    assert daily_weather.weather_calendar(weather_df).n_bytes > 10_000
    jobs = weather.attach_daily_weather, weather.flights_with_daily_weather
    expected = [Counter(job(spark, data_dir).collect()) for job in jobs]

    monkeypatch.setattr(lookup, "BROADCAST_MAX_BYTES", broadcast_bytes)
    monkeypatch.setattr(daily_weather, "UNPACKED_MAX_BYTES", broadcast_bytes)
    for job, unpacked_result in zip(jobs, expected):
        enriched_df = job(spark, data_dir)
        assert (
            "Exchange hashpartitioning" in get_physical_plan(enriched_df)
        ) == is_shuffled
        assert Counter(enriched_df.collect()) == unpacked_result
