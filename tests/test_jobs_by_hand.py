"""Tests for reporting jobs on small inputs with hand-computed expected results."""

import math
from datetime import date, timedelta
from statistics import NormalDist

import pytest

from latewing.operators.prior_history import with_prior_delays
from latewing.plans import delay_patterns, features, traffic, weather, weather_effects
from latewing.sources.tables import with_schedule_date
from tests import samples
from tests.comparing import rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that builds flights from overrides and returns a job's sorted rows."""

    def run_job(job, overrides, **tables):
        flights = [
            samples.make_flight(id, **fields) for id, fields in enumerate(overrides, 1)
        ]
        return rows(
            job(spark, samples.write_tables(tmp_path, flights=flights, **tables))
        )

    return run_job


def report(carrier, month=6, **metrics):
    period = {"report_year": 2019, "report_month": month}
    return {
        "unique_carrier": carrier,
        "origin": "AAA",
        "dest": "BBB",
        **period,
        **metrics,
    }


def test_carrier_comparison_weights_months_equally_and_pools_years(run):
    flights = [
        {"fl_date": date(2018, 1, 1), "arr_delay": 10, "distance": 100},
        {"fl_date": date(2019, 1, 1), "arr_delay": 20, "distance": 200},
        {"fl_date": date(2019, 2, 1), "arr_delay": 45, "distance": 500},
        {"op_unique_carrier": "YY", "arr_delay": None},
    ]
    passengers = [
        report("ZZ", passengers=7),
        report("ZZ", passengers=7),
        report("XX", passengers=1),
    ]
    fuel = [report("YY")]
    actual = run(
        traffic.carrier_comparison,
        flights,
        passengers=passengers,
        fuel_consumption=fuel,
    )
    assert actual == [("YY", None, 700, None, 0), ("ZZ", 30, 400, 14, None)]


def test_airport_with_one_way_traffic_has_null_total_and_ranks_last(run):
    flights = [
        {},
        {"origin": "BBB", "dest": "AAA"},
        *3 * [{"origin": "BBB", "dest": "AA0"}],
    ]
    assert run(traffic.busiest_airports, flights, passengers=[report("ZZ")]) == [
        ("flights", 1, "BBB", 4, 1, 5),
        ("flights", 2, "AAA", 1, 1, 2),
        ("flights", 3, "AA0", None, 3, None),
        ("passengers", 1, "AAA", 0, None, None),
        ("passengers", 2, "BBB", None, 0, None),
    ]


def test_states_are_flagged_until_cumulative_share_reaches_half(run):
    cities = 3 * ["A, TX"] + ["B/C, NY", "D, CAL"] + 2 * ["Nowhere"]
    flights = [{"origin_city_name": city} for city in cities] + [
        {"mkt_carrier_fl_num": None}
    ]
    assert run(traffic.states_covering_half, flights) == [
        ("AA", 4, 0, 0, 5 / 8, False),
        ("CA", 2, 1, 1 / 8, 4 / 8, True),
        ("NY", 3, 1, 1 / 8, 5 / 8, False),
        ("TX", 1, 3, 3 / 8, 3 / 8, True),
    ]


def test_box_stats_count_only_delays_beyond_iqr_fences_as_outliers(run):
    flights = [
        {"dep_delay": delay, "arr_delay": None} for delay in (-21, 10, 20, 30, 60, None)
    ]
    daily_weather = [
        {"city": city, "obs_date": date(2019, 6, 1), "conditions": conditions}
        for city, conditions in 2 * [("Aville, AA", "Overcast"), ("Btown, BB", "Snow")]
    ]
    assert run(
        weather_effects.weather_class_box_stats, flights, daily_weather=daily_weather
    ) == [
        ("dest", "Snowy", 6, 0, None, None, None, None, None, 0),
        ("origin", "Cloudy", 6, 5, 10, 20, 30, 10, 60, 1),
    ]


def test_delay_density_is_mean_of_gaussian_kernels(run):
    flights = [{"arr_delay": 0}, {"arr_delay": 10, "crs_arr_time": 1400}]
    rain = [
        samples.make_weather_event(
            "2019-06-01 11:00", "2019-06-01 12:00", iata_code="BBB"
        )
    ]
    density = run(
        weather_effects.delay_density_by_severity, flights, weather_events=rain
    )
    bandwidth = math.sqrt(50) * 2**-0.2
    assert [row[:3] for row in density] == [
        ("origin", 0, minute) for minute in range(-60, 61)
    ]
    assert density[65][3:] == pytest.approx(
        (bandwidth, NormalDist(0, bandwidth).pdf(5))
    )
    assert density[0][4] == 0


def test_known_categories_come_only_from_complete_training_rows(run):
    carriers = ["ZZ", "ZZ", "YY", "XX", "WW"]
    flights = [
        {"op_unique_carrier": c, "tail_num": None if c == "XX" else "Z1"}
        for c in carriers
    ]
    schedule = [
        samples.planned("2020-06-01", op_unique_carrier=c)
        for c in ("YY", "XX", "XX", "WW")
    ]
    assert run(features.category_gaps, flights, flight_schedule=schedule) == [
        ("op_unique_carrier", "WW", "unseen", 1),
        ("op_unique_carrier", "XX", "unseen", 2),
        ("op_unique_carrier", "ZZ", "absent", 2),
    ]


def test_takeoff_hours_round_half_to_even_and_all_tied_peaks_are_flagged(run):
    pairs = [(-5, 649), (179, 650), (0, 651), (180, 750), (359, 2351), (360, 5)]
    pairs += [(None, 5), (9, None)]
    flights = [
        {"crs_elapsed_time": minutes, "wheels_off": hhmm} for minutes, hhmm in pairs
    ]
    assert run(delay_patterns.takeoff_hours_by_haul, flights) == [
        ("Long", 0, 1, True),
        ("Medium", 8, 1, True),
        ("Medium", 24, 1, True),
        ("Short", 6, 2, True),
        ("Short", 7, 1, False),
    ]


def test_fuel_efficiency_uses_only_months_with_flights_passengers_and_fuel(run):
    flights = [
        {"arr_delay": 10, "distance": 100},
        {"arr_delay": 30, "distance": 300},
        {"arr_delay": None, "distance": 9000},
        {"arr_delay": 99, "fl_date": date(2019, 7, 1)},
        {"op_unique_carrier": "YY", "distance": 1000},
    ]
    months = [("ZZ", 6), ("ZZ", 6), ("ZZ", 7), ("YY", 6)]
    passengers = [report(carrier, month, passengers=5) for carrier, month in months]
    fuel = [
        report(carrier, month, total_gallons=40 * (month == 6))
        for carrier, month in months
    ]
    actual = run(
        traffic.fuel_efficiency_vs_delay,
        flights,
        passengers=passengers,
        fuel_consumption=fuel,
    )
    assert actual == [
        pytest.approx(("YY", 1, 40, 8046.72, 40 / 8046.72, 0, 1)),
        pytest.approx(("ZZ", 1, 80, 3218.688, 80 / 3218.688, 20, 1)),
    ]


def test_prior_delays_use_only_flights_at_least_seven_days_earlier(spark):
    history = [
        samples.make_flight(
            id, fl_date=date(2020, 1, 1) - timedelta(days_ago), arr_delay=delay
        )
        for id, (days_ago, delay) in enumerate(
            [(400, 10), (7, 20), (7, None), (6, 999)]
        )
    ]
    flight_dates = ("2018-01-01", "2019-12-31", "2020-01-01")
    schedule = [samples.planned(day, tail_num=None) for day in flight_dates]
    schedule_df = with_schedule_date(samples.table(spark, "flight_schedule", schedule))
    result_df = with_prior_delays(
        schedule_df, samples.table(spark, "flights", history), lag_days=7
    )
    columns = (
        "route_prior_n",
        "route_prior_mean",
        "route_prior_std",
        "tail_num_prior_n",
    )
    assert rows(result_df, *columns) == [
        (0, None, None, 0),
        (1, 10, None, 0),
        (2, 15, math.sqrt(50), 0),
    ]


def test_open_ended_weather_events_match_flights(run):
    rain = [samples.make_weather_event("2019-01-01 00:00", "9999-12-31 00:00")] * 100
    [(_, *values)] = run(weather.attach_event_weather, [{}], weather_events=rain)
    assert values == [0, 0, 0, 0, 1, 0, 0, 1] + 8 * [0]
