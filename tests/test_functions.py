"""Boundary and edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from airledger.functions import aqi, json_values, messages, numbers, times
from tests.rows import arrow_table, at, day, values

SENSITIVE_GROUPS_CATEGORY = "Unhealthy for Sensitive Groups"


@pytest.fixture
def evaluate(spark):
    """Return a helper that asserts a column function maps each key in ``cases`` to its expected value."""

    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame(
            arrow_table({"x": data_type}, [{"x": value} for value in cases])
        )
        assert dict(values(df.select("x", column_fn(col("x")).alias("y")))) == cases

    return assert_cases


def test_severity_label_clamps_out_of_range_aqi(evaluate):
    cases = {
        -1: "Good",
        50: "Good",
        51: "Moderate",
        100: "Moderate",
        101: SENSITIVE_GROUPS_CATEGORY,
        150: SENSITIVE_GROUPS_CATEGORY,
    }
    cases |= {
        151: "Unhealthy",
        200: "Unhealthy",
        201: "Very Unhealthy",
        301: "Very Unhealthy",
        None: None,
    }
    evaluate(aqi.severity_label, "int", cases)


def test_health_category_maps_out_of_range_aqi_to_hazardous(evaluate):
    cases = {
        -1: "Hazardous",
        0: "Good",
        75: "Moderate",
        300: "Very Unhealthy",
        301: "Hazardous",
        None: None,
    }
    evaluate(aqi.health_category, "int", cases)


def test_pollutant_code_lookups_require_exact_match_in_both_directions(evaluate):
    evaluate(
        aqi.pollutant_of_code,
        "string",
        {"88101": "PM2.5", "44201": "O3", "81102": None, None: None},
    )
    evaluate(
        aqi.code_of_pollutant,
        "string",
        {"PM2.5": "88101", "O3": "44201", "pm2.5": None, None: None},
    )


def test_ties_round_to_even(evaluate):
    cases = {
        99.4: 99,
        99.5: 100,
        100.5: 100,
        101.5: 102,
        -0.5: 0,
        -1.5: -2,
        100.50000001: 101,
        None: None,
    }
    evaluate(numbers.round_half_even, "double", cases)


def test_parse_day_accepts_only_valid_year_month_day_strings(evaluate):
    cases = {"2026-05-06": day(6), "2026-5-6": day(6), "2024-02-29": date(2024, 2, 29)}
    invalid_dates = [
        "2025-02-29",
        "2026-05",
        "2026/05/06",
        "26-05-06",
        "2026-05-06 ",
        "2026-05-06\n",
        "0000-01-01",
        "",
    ]
    evaluate(times.parse_day, "string", cases | dict.fromkeys(invalid_dates))


def test_date_and_time_functions_use_utc(evaluate):
    microsecond = timedelta(microseconds=1)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    evaluate(
        times.utc_date,
        "timestamp",
        {
            at(2): day(2),
            at(2) - microsecond: day(1),
            epoch - microsecond: date(1969, 12, 31),
        },
    )
    evaluate(
        times.hour_end,
        "timestamp",
        {at(2): at(2, 1), at(2) - microsecond: at(2), at(2, 0.5): at(2, 1)},
    )
    evaluate(times.utc_instant, "date", {day(2): at(2), None: None})
    evaluate(
        times.utc_stamp,
        "timestamp",
        {at(2) - microsecond: "2026-05-01T23:59:59", at(2, 3.5): "2026-05-02T03:30:00"},
    )
    evaluate(times.compact_date, "date", {day(2): "20260502"})


def test_seconds_between_rounds_down_even_when_negative(evaluate):
    microsecond = timedelta(microseconds=1)
    cases = {at(1): 0, at(1) + microsecond: 0, at(1) - microsecond: -1, at(1, 1): 3600}
    evaluate(lambda end: times.seconds_between(lit(at(1)), end), "timestamp", cases)


def test_naive_datetime_is_treated_as_utc():
    assert times.as_utc(datetime(2026, 5, 2)) == at(2)
    assert times.as_utc(datetime.fromisoformat("2026-05-01T20:00-04:00")).date() == day(
        2
    )


def test_json_parsing_requires_a_single_complete_value(spark):
    valid_json = ["[1]", ' {"a": 1}\n', "null", '"x"', '{"a": 1, "a": 2}']
    malformed_json = [
        "",
        " ",
        "[1] x",
        "[1]]",
        "{}{}",
        "1, 2",
        "[1",
        "[1,]",
        "{'a': 1}",
        "NaN",
        None,
    ]
    raw_df = spark.createDataFrame(
        arrow_table(
            {"text": "string"}, [{"text": text} for text in valid_json + malformed_json]
        )
    )
    parsed_df = json_values.with_parsed_json(raw_df, "text", "value")
    assert values(parsed_df.filter(col("value").isNotNull()), "text") == sorted(
        valid_json
    )


def test_render_template_preserves_special_characters_in_values(evaluate):
    cases = {"a {b} %s $1": "<a {b} %s $1> at 7", "": "<> at 7"}
    evaluate(
        lambda _: messages.render_template("<{x}> at {limit}", limit=7), "string", cases
    )
