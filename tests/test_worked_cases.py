"""Tests for named queries on small inputs, checked against hand-calculated results."""

from __future__ import annotations

import math

import pytest

from airledger.sources.tables import (
    COUNTIES,
    DAILY,
    FORECASTS,
    HISTORY_RESPONSES,
    INCOMING_READINGS,
    LOCATIONS,
    OBSERVATIONS,
)
from tests.named_queries import QUERIES
from tests.rows import (
    at,
    daily_row,
    day,
    place,
    reading,
    response,
    make_incoming_forecast,
    make_daily_series,
    values,
    write_tables,
)

FIRST_DAY, CALENDAR_DAYS = -141, 158


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns the selected columns' sorted values."""

    def run_query(name: str, tables: dict, columns: str) -> list:
        return values(
            QUERIES[name](spark, write_tables(tmp_path, tables)), *columns.split()
        )

    return run_query


def test_readings_to_forecast(answer):
    observations = [
        reading(1, 1, at(1), 300),
        reading(3, 1, at(2, 23.9), 180, pollutant=None),
        reading(2, 1, at(2, 23.9), 100, pollutant=None),
        reading(4, 1, at(2), 99),
        reading(5, 2, at(40), -1),
        reading(6, 3, at(1), 5),
        reading(7, 3, at(1), 201, pollutant="pm2.5"),
        reading(8, 9, at(1), 50),
    ]
    tables = {
        LOCATIONS: [place(loc_id) for loc_id in (1, 2, 3, 4)],
        OBSERVATIONS: observations,
    }
    assert answer(
        "readings_to_forecast",
        tables,
        "location_name target_date forecast_aqi label is_alert",
    ) == [
        ("Place 1", day(3), 100, "Moderate", True),
        ("Place 2", day(41), -1, "Good", False),
        ("Place 3", day(2), 201, "Very Unhealthy", True),
    ]


def test_ignored_revisions(answer):
    incoming = [
        (1, 1, 1, 120),
        (2, 1, 1, 100),
        (2, 1, 1, 100),
        (3, 1, 1, 99),
        (4, 1, 2, None),
        (5, 1, 2, 100),
    ]
    incoming += [
        (6, 1, 2, 150),
        (7, 1, 3, 10),
        (8, 1, 3, 10),
        (9, 9, 1, 1),
        (10, 9, 1, 2),
    ]
    tables = {
        LOCATIONS: [place(1)],
        OBSERVATIONS: [
            reading(2, 1, at(1), 120, pollutant=None),
            reading(1, 1, at(1), 99, pollutant=None),
        ],
        INCOMING_READINGS: [
            reading(seq, loc_id, at(day_num), aqi, pollutant=None)
            for seq, loc_id, day_num, aqi in incoming
        ],
    }
    assert answer(
        "ignored_revisions",
        tables,
        "timestamp_utc kept_aqi revised_aqi revisions crosses_threshold",
    ) == [
        (at(1), 99, 100, 2, True),
        (at(2), 100, 150, 1, False),
    ]


def test_dedup_first_wins(answer):
    samples = [
        (5, 70, None),
        (3, 40, None),
        (3, 40, None),
        (1, None, None),
        (6, 10, "O3"),
        (7, 20, "O3 "),
    ]
    incoming = [
        reading(seq, 9, at(1), aqi, pollutant=pollutant)
        for seq, aqi, pollutant in samples
    ]
    tables = {
        INCOMING_READINGS: [
            *incoming,
            reading(8, None, at(1), 5),
            reading(9, 9, None, 5),
        ]
    }
    assert answer("dedup_first_wins", tables, "pollutant aqi ingest_seq arrivals") == [
        (None, 40, 3, 2),
        ("O3", 10, 6, 1),
        ("O3 ", 20, 7, 1),
    ]


def test_reconcile_daily_aggregates(answer):
    tables = {
        OBSERVATIONS: [
            reading(0, 1, at(1), 60),
            *(reading(day_num, 1, at(day_num), 50) for day_num in range(1, 6)),
        ],
        DAILY: [
            daily_row(1, 2, 50, estimate=True),
            *make_daily_series(1, [None, 51, 50, 50], first_day=3),
        ],
    }
    assert answer(
        "reconcile_daily_aggregates",
        tables,
        "date problem stored_max observed_max readings",
    ) == [
        (day(1), "missing", None, 60, 2),
        (day(2), "estimate", 50, 50, 1),
        (day(3), "differs", None, 50, 1),
        (day(4), "differs", 51, 50, 1),
    ]


def test_outdated_estimates(answer):
    observed = [
        daily_row(1, day_num, aqi)
        for day_num, aqi in {1: 10, 3: 15, 11: 95, 20: 5}.items()
    ]
    estimates_by_day = {2: 12, 4: 26, 5: None, 12: 85, 21: 5}
    estimates = [
        daily_row(1, day_num, aqi, estimate=True)
        for day_num, aqi in estimates_by_day.items()
    ]
    assert answer(
        "outdated_estimates",
        {DAILY: observed + estimates},
        "date before_date after_date expected_max",
    ) == [
        (day(4), day(3), day(11), 25),
        (day(5), day(3), day(11), 35),
        (day(12), day(11), day(20), None),
        (day(21), day(20), None, None),
    ]


def test_category_days(answer):
    daily = [
        *make_daily_series(1, [301, 50, 0, None, -1], first_day=0),
        daily_row(1, 9, 51, estimate=True),
    ]
    assert answer(
        "category_days", {DAILY: daily}, "month_start category day_count share"
    ) == [
        (day(-29), "Hazardous", 1, 1.0),
        (day(1), None, 1, 0.25),
        (day(1), "Good", 2, 0.5),
        (day(1), "Hazardous", 1, 0.25),
    ]


def test_category_audit(answer):
    samples = [
        (1, 100, "Moderate"),
        (1, 51, "Moderate"),
        (2, 51, "Moderate"),
        (1, 50, "good"),
        (1, -1, None),
    ]
    observations = [
        reading(0, loc_id, at(1), aqi, category=category)
        for loc_id, aqi, category in samples
    ]
    columns = "reported computed readings location_count agrees"
    assert answer("category_audit", {OBSERVATIONS: observations}, columns) == [
        (None, "Hazardous", 1, 1, False),
        ("Moderate", "Moderate", 3, 2, True),
        ("good", "Good", 1, 1, False),
    ]


def test_recover_utc_times(answer):
    payloads = [
        *(f'{{"LocalTimeZone": "{zone}"}}' for zone in ("PST", "MST", "pst")),
        '{"LocalTimeZone": "E',
        None,
    ]
    observations = [
        reading(seq, 1, at(1, 16), 5, raw_json=payload)
        for seq, payload in enumerate(payloads)
    ]
    assert answer(
        "recover_utc_times",
        {OBSERVATIONS: observations},
        "id local_time_zone true_utc changes_day",
    ) == [
        (0, "PST", at(2), True),
        (1, "MST", at(1, 23), False),
        (2, "pst", None, None),
        (3, None, at(1, 16), False),
        (4, None, at(1, 16), False),
    ]


def test_alert_skill(answer):
    forecasts = [
        (1, 100, "a"),
        (1, 100, "a"),
        (2, 100, "a"),
        (1, 99, "a"),
        (1, 0, "a"),
        (3, 100, "a"),
        (4, 100, "a"),
    ]
    tables = {
        DAILY: [
            *make_daily_series(1, [100, 99, None]),
            daily_row(1, 4, 100, estimate=True),
        ],
        FORECASTS: [
            make_incoming_forecast(
                0, 1, aqi, target_date=day(day_num), model_name=model
            )
            for day_num, aqi, model in [*forecasts, (2, 99, None)]
        ],
    }
    assert answer(
        "alert_skill",
        tables,
        "model_name hits false_alarms misses quiet hit_precision hit_recall",
    ) == [
        (None, 0, 0, 0, 1, None, None),
        ("a", 2, 1, 2, 0, 2 / 3, 0.5),
    ]


def test_forecast_error_by_model(answer):
    forecasts = [
        (0, 48, "a"),
        (1, 53, "a"),
        (1, 46, "a"),
        (2, 9, "a"),
        (3, 9, "a"),
        (1, 50, None),
    ]
    tables = {
        DAILY: [
            *make_daily_series(1, [50, 50, None], first_day=0),
            daily_row(1, 3, 50, estimate=True),
        ],
        FORECASTS: [
            make_incoming_forecast(
                0, 1, aqi, target_date=day(day_num), model_name=model
            )
            for day_num, aqi, model in forecasts
        ],
    }
    assert answer(
        "forecast_error_by_model",
        tables,
        "model_name month_start compared mae rmse bias",
    ) == [
        (None, day(1), 1, 0, 0, 0),
        ("a", day(-29), 1, 2, 2, -2),
        ("a", day(1), 2, 3.5, math.sqrt(12.5), -0.5),
    ]


def test_baseline_backtest(answer):
    daily = [
        *make_daily_series(1, [10, 20, None, 60, 40]),
        daily_row(1, 6, 999, estimate=True),
        daily_row(2, 1, 5),
    ]
    assert answer(
        "baseline_backtest",
        {DAILY: daily},
        "location_id model_name scored_days mae rmse",
    ) == [
        (1, "mean", 2, 10, 10),
        (1, "persistence", 2, 15, math.sqrt(250)),
    ]


def test_alert_backtest(answer):
    daily = [
        *make_daily_series(1, [100, 99, 100, None, 150]),
        daily_row(1, 6, 5, estimate=True),
        daily_row(1, 20, 101),
    ]
    columns = (
        "location_id forecast_count breaches alerts all_clears longest_alert in_alert"
    )
    assert answer(
        "alert_backtest",
        {DAILY: [*daily, daily_row(2, 1, 99), daily_row(3, 1, None)]},
        columns,
    ) == [
        (1, 5, 4, 2, 1, 3, True),
        (2, 1, 0, 0, 0, 0, False),
    ]


def test_coverage_by_date(answer):
    daily = [
        daily_row(1, 16, None),
        daily_row(2, 16, 5, estimate=True),
        daily_row(9, 16, 5),
        daily_row(1, 17, 5),
    ]
    tables = {LOCATIONS: [place(loc_id) for loc_id in (1, 2, 3, 4)], DAILY: daily}
    rows = answer(
        "coverage_by_date",
        tables,
        "date real_locations estimated_locations missing_locations coverage",
    )
    assert rows == [
        *((day(day_num), 0, 0, 4, 0) for day_num in range(FIRST_DAY, 16)),
        (day(16), 1, 1, 2, 0.5),
    ]


def test_stale_locations(answer):
    daily = [
        daily_row(1, 15, None),
        daily_row(2, 14, 5),
        daily_row(2, 16, 5, estimate=True),
        daily_row(9, 1, 5),
    ]
    tables = {LOCATIONS: [place(loc_id) for loc_id in (1, 2, 3)], DAILY: daily}
    rows = answer("stale_locations", tables, "location_id newest_date age_hours")
    assert rows == [(2, day(14), 72), (3, None, None)]


def test_daily_history(answer):
    daily = [
        daily_row(1, 10, 5, estimate=True),
        *make_daily_series(1, [1, None], first_day=-51),
        daily_row(9, 99, 5),
    ]
    tables = {
        LOCATIONS: [place(1, "a"), place(2, "a"), place(3, "Z")],
        DAILY: [*daily, daily_row(2, -50, 2), daily_row(3, 1, 3)],
    }
    assert answer(
        "daily_history", tables, "row_no name location_id date max_aqi is_interpolated"
    ) == [
        (1, "Z", 3, day(1), 3, False),
        (2, "a", 1, day(10), 5, True),
        (3, "a", 1, day(-50), None, False),
        (4, "a", 2, day(-50), 2, False),
    ]


def test_presence_preview(answer):
    daily = [
        daily_row(3, FIRST_DAY, None),
        daily_row(2, FIRST_DAY + 4, 5, estimate=True),
        daily_row(1, FIRST_DAY, 5),
    ]
    tables = {LOCATIONS: [place(1, "a"), place(3, "B"), place(2, "B")], DAILY: daily}
    rows = answer("presence_preview", tables, "row_no location_id date has_data")
    assert rows[:3] == [
        (1, 2, day(FIRST_DAY), 0),
        (2, 3, day(FIRST_DAY), 1),
        (3, 2, day(FIRST_DAY + 1), 0),
    ]
    assert rows[8:] == [(9, 2, day(FIRST_DAY + 4), 1), (10, 3, day(FIRST_DAY + 4), 0)]


def test_presence_by_name(answer):
    tables = {
        LOCATIONS: [place(1, "a"), place(2, "a"), place(3, "B")],
        DAILY: [daily_row(2, 16, None)],
    }
    rows = answer("presence_by_name", tables, "date has_data names_present")
    assert len(rows) == CALENDAR_DAYS
    assert rows[-2:] == [(day(15), [0, 0], 0), (day(16), [0, 1], 1)]


def test_interpolation_backtest(answer):
    daily = [
        *make_daily_series(1, [99, 100, 98, None, 110]),
        daily_row(1, 3, 5),
        daily_row(1, 6, 0, estimate=True),
    ]
    columns = "gap_days trials mae breaches missed_breaches false_breaches"
    assert answer(
        "interpolation_backtest", {DAILY: [*daily, daily_row(1, 12, 5)]}, columns
    ) == [
        (1, 1, 2, 1, 1, 0),
        (2, 1, 5, 0, 0, 1),
        (3, 2, 4, 1, 0, 1),
    ]


def test_leading_pollutants(answer):
    samples = [
        (1, "O3", 100),
        (1, None, 100),
        (1, None, 7),
        (2, "O3", -1),
        (3, "O3", 120),
        (3, None, 121),
    ]
    samples += [(0, "o3", 5)]
    observations = [
        reading(0, 9, at(day_num, 23), aqi, pollutant=pollutant)
        for day_num, pollutant, aqi in samples
    ]
    columns = (
        "month_start pollutant reported_days leading_days leading_breach_days peak_aqi"
    )
    assert answer("leading_pollutants", {OBSERVATIONS: observations}, columns) == [
        (day(-29), "o3", 1, 1, 0, 5),
        (day(1), None, 2, 2, 2, 121),
        (day(1), "O3", 3, 2, 1, 120),
    ]


def test_import_store(answer):
    observations = [
        reading(0, loc_id, at(1, 23), aqi, pollutant=None)
        for loc_id, aqi in [(1, 5), (1, -1), (9, 3)]
    ]
    tables = {
        LOCATIONS: [place(1)],
        OBSERVATIONS: observations,
        DAILY: make_daily_series(1, [None]),
    }
    assert answer(
        "import_store",
        tables,
        "table_name day row_count repeated_keys orphan_rows aqi_sum",
    ) == [
        ("daily_aggregates", day(1), 1, 0, 0, None),
        ("locations", None, 1, 0, 0, None),
        ("observations", day(1), 3, 1, 1, 7),
    ]


def test_location_param_codes(answer):
    samples = [
        (1, "PM2.5"),
        (1, "O3"),
        (1, "O3"),
        (1, "CO"),
        (2, "pm2.5"),
        (2, "PM2.5 "),
        (3, None),
        (9, "O3"),
    ]
    tables = {
        LOCATIONS: [place(loc_id) for loc_id in (1, 2, 3, 4)],
        OBSERVATIONS: [
            reading(0, loc_id, at(1), 5, pollutant=pollutant)
            for loc_id, pollutant in samples
        ],
    }
    assert answer(
        "location_param_codes", tables, "location_id pollutants param_codes"
    ) == [
        (1, ["CO", "O3", "PM2.5"], ["44201", "88101"]),
        (2, ["PM2.5 ", "pm2.5"], []),
        (3, [], []),
    ]


def test_repair_and_verify_coverage(answer):
    sample = {
        "date_local": "2026-05-09",
        "parameter_code": "88101",
        "sample_duration_code": "X",
        "aqi": 75,
    }
    tables = {
        LOCATIONS: [place(1), place(2), place(3)],
        COUNTIES: [{"location_id": 1, "state": "06", "county": "001"}],
        OBSERVATIONS: [reading(1, 1, at(1), 5)],
        DAILY: [
            daily_row(loc_id, day_num, 5) for loc_id in (1, 2) for day_num in (1, 16)
        ],
        HISTORY_RESPONSES: [
            response(1, 1, {"Data": [sample]}, request_date=day(9), param_code="88101")
        ],
    }
    columns = (
        "location_id missing_before missing_after_history missing_after_interpolation"
    )
    assert answer("repair_and_verify_coverage", tables, columns) == [
        (1, 156, 155, 142),
        (2, 156, 156, 156),
        (3, 158, 158, 158),
    ]
