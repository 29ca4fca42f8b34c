"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import isnull, lit

from hailstat.functions import clock, display, geo, money
from hailstat.functions.json_text import parse_object, typed_fields
from hailstat.session import create_literal_df


@pytest.fixture
def check(spark):
    """Assert that a function of one double column maps each input to its expected result."""

    def assert_cases(function, cases: dict) -> None:
        df = create_literal_df(spark, {"x": "double"}, [(value,) for value in cases])
        assert [row[0] for row in df.select(function("x")).collect()] == list(
            cases.values()
        )

    return assert_cases


def test_cents_rounds_decimal_value_half_up(check):
    check(
        money.cents,
        {1.005: 101, 2.675: 268, -0.005: -1, -0.004: 0, 0.1 + 0.2: 30, 12.5: 1250},
    )


def test_cents_returns_zero_for_null_and_non_finite_values(check):
    check(money.cents, {None: 0, math.nan: 0, math.inf: 0, -math.inf: 0})


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(1000, numPartitions=7).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(money.exact_sum("amount")).first()[0] == 100.0


def test_currency_text(check):
    cases = {
        1234.5: "$1,234.50",
        -7.05: "-$7.05",
        0.0: "$0.00",
        -0.001: "$0.00",
        None: "$0.00",
    }
    check(display.currency_text, cases)


def test_percent_text_rounds_half_up(check):
    check(
        display.percent_text,
        {1 / 16: "6.3%", 1.0: "100.0%", 0.0: "0.0%", 2 / 3: "66.7%"},
    )


def test_business_day_start_boundary_is_inclusive(check):
    cases = {
        100.0: 0,
        399.999: 0,
        400.0: 1,
        99.0: -1,
        1e300: None,
        math.nan: None,
        None: None,
    }
    check(
        lambda seconds: clock.business_day(seconds, origin=100, day_seconds=300), cases
    )


def test_hours_are_utc_before_and_after_the_epoch(check):
    check(clock.hour_of_day, {0.0: 0, 3599.9: 0, 3600.0: 1, -1.0: 23})


def test_whole_millis_rounds_half_away_from_zero(check):
    check(clock.whole_millis, {0.0625: 63, -0.0625: -63, 0.0004: 0, None: None})


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((0.0, 0.0), (0.0, 1.0), 111.195),
        ((0.0, 179.5), (0.0, -179.5), 111.195),
        ((90.0, 10.0), (90.0, -170.0), 0.0),
        ((10.0, 20.0), (-10.0, -160.0), 20015.087),
    ],
)
def test_great_circle_distance(spark, start, end, km):
    distance = geo.great_circle_km(*map(lit, (*start, *end)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(km, abs=1e-3)


def test_json_parsing_distinguishes_malformed_documents_from_type_mismatches(spark):
    fields = {"name": "string", "size": "double", "day": "int"}
    malformed = (None, None, None, True)
    # Synthetic inputs, most of them intentionally invalid.
    cases = {
        '{"day": 3, "size": 2, "name": "a\\u00e9 "}': ("aé ", 2.0, 3, False),
        '{"name": 7, "size": "2", "day": 3}': ("7", None, 3, False),
        '{"size": {"name": "inner"}, "day": 3.0, "name": "a"}': (
            "a",
            None,
            None,
            False,
        ),
        '{"day": 99999999999, "Name": "a"}': (None, None, None, False),
        '{"name": "a", "size": "2", "da': malformed,
        '{"name": "a"} trailing': malformed,
        '{"name": "a"}, {"name": "b"}': malformed,
        '{"name": "a"},null]}': malformed,
        '[{"name": "a"}]': malformed,
        "{'name': 'a'}": malformed,
        '{"name": "a", "size": NaN}': malformed,
        "17": malformed,
        "": malformed,
        None: malformed,
    }
    input_df = create_literal_df(spark, {"text": "string"}, [(text,) for text in cases])
    parsed_df = parse_object(input_df, "text", fields).select(
        "text", *typed_fields("document", fields), isnull("document")
    )
    assert {row[0]: tuple(row[1:]) for row in parsed_df.collect()} == cases
