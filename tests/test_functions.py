"""Unit tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from latewing.functions import (
    clock,
    csv_fields,
    delays,
    places,
    probability,
    sql_text,
    weather,
)
from tests import samples
from tests.comparing import evaluate_expression, rows


def check(spark, function, kind, cases):
    assert evaluate_expression(spark, function(F.col("x")), kind, list(cases)) == list(
        cases.values()
    )


def test_leading_date_accepts_only_valid_iso_dates(spark):
    cases = {"2020-02-29 00:00:00": date(2020, 2, 29), "2020-01-02": date(2020, 1, 2)}
    invalid_dates = [
        "2019-02-29",
        "2020-1-2",
        " 2020-01-02",
        "07/14/2018",
        "2020",
        "",
        None,
    ]
    check(spark, clock.leading_date, "string", cases | dict.fromkeys(invalid_dates))


def test_hhmm_time_conversions(spark):
    check(spark, clock.clock_hour, "int", {5: 0, 1359: 13, 2400: 24, None: None})
    check(spark, clock.clock_minutes, "int", {5: 5, 1330: 810, 2400: 1440})
    check(spark, clock.decimal_hours, "int", {0: 0, 1330: 13.5, 2400: 24})
    check(
        spark,
        clock.nearest_hour,
        "double",
        {649.0: 6, 650.0: 6, 651.0: 7, 750.0: 8, 2351.0: 24},
    )


@pytest.mark.parametrize(
    "departs, arrives, minutes, kept, rolled",
    [
        (5, 2400, 1435.0, "2019-06-02 00:00", "2019-06-02 00:00"),
        (2300, 615, 255.0, "2019-06-01 06:15", "2019-06-02 06:15"),
        (1000, 950, 50.0, "2019-06-01 09:50", "2019-06-01 09:50"),
        (5, 2355, 50.0, "2019-06-01 23:55", "2019-05-31 23:55"),
        (2300, 100, None, "2019-06-01 01:00", "2019-06-02 01:00"),
    ],
)
def test_scheduled_arrival_with_and_without_date_rollover(
    spark, departs, arrives, minutes, kept, rolled
):
    row = samples.make_flight(
        1, crs_dep_time=departs, crs_arr_time=arrives, crs_elapsed_time=minutes
    )
    arrivals = [clock.scheduled_times(rollover)["dest"] for rollover in (False, True)]
    expected = tuple(map(datetime.fromisoformat, (kept, rolled)))
    assert rows(samples.table(spark, "flights", [row]).select(arrivals)) == [expected]


@pytest.mark.parametrize(
    "scheme, expected",
    [
        ("numbered", [1, 1, 1, 2, 2, 3, 3, None]),
        ("named", ["Short", "Short", "Medium", "Medium", "Long", "Long", "Long", None]),
        ("plausible", [None, "Short", "Short", "Medium", "Medium", "Long", None, None]),
    ],
)
def test_haul_class_boundaries(spark, scheme, expected):
    haul = clock.haul_class(F.col("x"), clock.HAUL_SCHEMES[scheme])
    assert (
        evaluate_expression(
            spark, haul, "double", [0, 179, 180, 181, 360, 361, 721, None]
        )
        == expected
    )


def test_extracts_state_and_primary_city(spark):
    states = {
        "Aa, XY": "XY",
        "Aa, xyz, QQ": "xy",
        "Aa, X": None,
        "Aa,XY": None,
        None: None,
    }
    check(spark, places.state_of, "string", states)
    cities = {
        "Aa/Bb/Cc, XY": "Aa, XY",
        "Aa, X/Y, Z": "Aa, X/Y, Z",
        "Aa/Bb": "Aa",
        "Añ": "Añ",
    }
    check(spark, places.primary_city, "string", cities)


def test_weather_mappings_match_only_known_spellings(spark):
    flags = {"Rain": 1, "RAIN": 1, "rain": 1, "Rain ": 0, "Snow": 0, None: 0}
    check(spark, lambda kind: weather.event_flag(kind, "rain"), "string", flags)
    levels = {
        "UNK": 1,
        "Moderate": 2,
        "Other": 3,
        "light": None,
        "Heavy ": None,
        None: None,
    }
    check(spark, weather.severity_level, "string", levels)
    classes = {
        "Clear": "Sunny",
        "Snow, Overcast": "Snowy",
        "clear": None,
        "Rain, Fog": None,
    }
    check(spark, weather.weather_class, "string", classes)


def test_conditions_are_extracted_only_from_valid_responses(spark):
    valid_body = '{"days": [{"conditions": "Clear"}]}'
    # Synthetic responses that a failing service might return.
    invalid_bodies = [
        None,
        "",
        "<html>Back soon</html>",
        valid_body[:-1],
        valid_body + " and more",
        valid_body + "}",
        valid_body + "]}",
        valid_body + '],"x":[1',
        valid_body + '],"closed":true}',
        valid_body + ',"seal"]',
        valid_body[:-1] + ', "more": tru}',
        '{"days": ["{\\"conditions\\": \\"Clear\\"}"]}',
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + ', "more": 1',
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"days": []}',
        '{"days": {"conditions": "Clear"}}',
        '{"days": [{"conditions": ""}]}',
        '{"days": [{"conditions": 12}]}',
        '{"days": [{"conditions": ["Clear"]}]}',
        '{"days": [{"conditions": null}, {"conditions": "Clear"}]}',
        '{"days": [{"hours": [{"conditions": "Clear"}]}]}',
    ]
    valid_cases = {
        valid_body: "Clear",
        '{"days": [{"a": 1, "a": 2, "conditions": "Fog"}, {"b": 1, "b": 2}]}': "Fog",
        f"\n {valid_body}\n": "Clear",
        '{"days": [{"conditions": " l\\u00e9g\\u00e8re "}, 3]}': " légère ",
        '{"a": 1, "a": 2, "days": [{"conditions": "null"}]}': "null",
    }
    cases = valid_cases | dict.fromkeys(invalid_bodies)
    check(
        spark,
        lambda body: weather.response_conditions(F.lit(200), body),
        "string",
        cases,
    )
    statuses = {200: "Clear", 500: None, None: None}
    check(
        spark,
        lambda status: weather.response_conditions(status, F.lit(valid_body)),
        "int",
        statuses,
    )


def test_csv_lines_split_at_unquoted_commas(spark):
    long_field = 'x""y,' * 20_000
    cases = {
        'a,"b,c",,"say ""hi""", d ,""': ["a", "b,c", None, 'say "hi"', " d ", None],
        ",": [None, None],
        f'"{long_field}",z': [long_field.replace('""', '"'), "z"],
        'a,say "hi" now,c': ["a", 'say "hi" now', "c"],
        'a,say "hi now,c': None,
        'a,"open': None,
        'a,"b"c': None,
    }

    def parse_line(line):
        return F.transform(csv_fields.split_fields(line), csv_fields.field_text)

    check(spark, parse_line, "string", cases)


def test_is_clock_time_matches_numeric_hhmm_validation(spark):
    time_strings = [
        str(n).zfill(width) for width in (1, 2, 3, 4) for n in range(10**width)
    ]
    cases = {text: int(text) <= 2400 and int(text) % 100 < 60 for text in time_strings}
    cases |= dict.fromkeys(
        ["00100", "12:30", "12.0", "-5", " 5", "5\n", "", None], False
    )
    check(spark, csv_fields.is_clock_time, "string", cases)


def test_numbers_must_be_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e3", "1,204", " 1", "n/a", None]
    )
    integers = {
        "12": 12,
        "-12.0": -12,
        "007": 7,
        "12.5": None,
        "99999999999": None,
        **invalid_cases,
    }
    check(
        spark,
        lambda text: csv_fields.parse_field(text, IntegerType()),
        "string",
        integers,
    )
    doubles = {"12": 12.0, "-0.25": -0.25, **invalid_cases}
    check(
        spark,
        lambda text: csv_fields.parse_field(text, DoubleType()),
        "string",
        doubles,
    )


def test_negative_delays_are_clipped_to_zero_and_nulls_preserved(spark):
    check(spark, delays.early_as_zero, "double", {-3.0: 0, 0.0: 0, 4.0: 4, None: None})


@pytest.mark.parametrize("power", [-1.0, 0.0, 0.6, 2.0, 3.0])
def test_yeo_johnson_is_strictly_increasing_and_invertible(spark, power):
    values = [-60.0, -0.5, 0.0, 1.0, 1300.0]
    forward = delays.yeo_johnson(F.col("x"), F.lit(power))
    transformed = evaluate_expression(spark, forward, "double", values)
    assert transformed == sorted(set(transformed))
    inverse = delays.inverse_yeo_johnson(F.col("x"), F.lit(power))
    assert evaluate_expression(spark, inverse, "double", transformed) == pytest.approx(
        values
    )


def test_inverse_yeo_johnson_returns_null_when_out_of_range(spark):
    cases = {0.0: 0.0, 1.0: None, 2.0: None, None: None}
    check(
        spark,
        lambda value: delays.inverse_yeo_johnson(value, F.lit(-1.0)),
        "double",
        cases,
    )


def test_tail_probabilities_match_known_values(spark):
    x = F.col("x")
    normal = evaluate_expression(
        spark, probability.normal_cdf(x), "double", [-5.0, 0.0, 1.5, None]
    )
    assert normal == pytest.approx([NormalDist().cdf(z) for z in (-5, 0, 1.5)] + [None])
    f = evaluate_expression(
        spark, probability.f_upper_tail(x, F.lit(2), F.lit(6)), "double", [0, 3, None]
    )
    assert f == pytest.approx([1, 0.125, None])

    points = [0.3, 0.7, 0.999, 1.0, 1.358, 3.0]
    terms = range(1, 99)
    series = [
        -2 * sum((-1) ** k * math.exp(-2 * (k * p) ** 2) for k in terms) for p in points
    ]
    tail = probability.kolmogorov_upper_tail(x, F.lit(1))
    assert evaluate_expression(spark, tail, "double", [0.0, *points]) == pytest.approx(
        [1, *series]
    )


def test_generated_sql_escapes_identifiers_and_preserves_precision(spark):
    col_name = "St. O'Hare, `IL`"
    df = spark.range(1).select(F.lit(2.0).alias(col_name))
    sum_sql = sql_text.weighted_sum([col_name] * 2000, [1e-7 / 3] * 2000, -1.0)
    assert df.selectExpr(sum_sql).first()[0] == pytest.approx(4e-4 / 3 - 1, rel=1e-15)
    assert df.selectExpr(sql_text.double_array([1 / 3, -1e-300])).first()[0] == [
        1 / 3,
        -1e-300,
    ]
