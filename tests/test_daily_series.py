"""Example-based tests for daily rollups, gaps, coverage, features and the dashboard date range."""

from __future__ import annotations

import pytest

from airledger.jobs.rollup import refresh_recent_daily_rollup
from airledger.operators import coverage, daily, features
from airledger.operators.calendar import DayRange
from airledger.operators.dashboard import Dashboard, build_forecast_cards
from airledger.sources.tables import DAILY, FORECASTS, LOCATIONS, OBSERVATIONS
from tests.compare import physical_plan
from tests.rows import (
    at,
    daily_row,
    day,
    place,
    reading,
    make_incoming_forecast,
    make_daily_series,
    values,
)


def test_daily_rollup_aggregates_across_pollutants(frame):
    rows = [
        reading(1, 1, at(1), 40),
        reading(2, 1, at(1, 23.99), 60),
        reading(3, 1, at(1), 20, pollutant="O3"),
    ]
    assert values(daily.aggregate_daily(frame(OBSERVATIONS, rows))) == [
        (1, day(1), 60, 40.0, 20, 3, False)
    ]


@pytest.mark.parametrize(("whole_days", "highest"), [(True, 150), (False, 30)])
def test_whole_days_extends_midday_refresh_to_start_of_oldest_day(
    store, frame, whole_days, highest
):
    rows = [
        reading(1, 1, at(0, 23), 999),
        reading(2, 1, at(1, 6), 150),
        reading(3, 1, at(1, 18), 30),
    ]
    store.write_all(
        {
            OBSERVATIONS: frame(OBSERVATIONS, rows),
            DAILY: frame(DAILY, [daily_row(1, 1, 5, True)]),
        }
    )
    assert refresh_recent_daily_rollup(store, at(3, 12), whole_days=whole_days) == 1
    assert values(store.read(DAILY), "date", "max_aqi", "is_interpolated") == [
        (day(1), highest, False)
    ]


@pytest.mark.parametrize(
    ("today", "age", "is_stale"), [(0, -24, False), (3, 48, False), (4, 72, True)]
)
def test_data_becomes_stale_at_three_days_old(frame, today, age, is_stale):
    daily_df = frame(DAILY, [daily_row(1, 1, None), daily_row(1, 4, 50, estimate=True)])
    assert values(daily.check_staleness(daily.real_rows(daily_df), day(today))) == [
        (day(1), age, is_stale)
    ]


@pytest.mark.parametrize("length", [1, 64, 65, 200])
def test_presence_matrix_is_correct_across_bitmap_word_boundaries(frame, length):
    present_days = [0, 1, 1, 63, 64, 65, 128, 129, 200, 201]
    daily_df = frame(
        DAILY, [daily_row(1, day_number, None) for day_number in present_days]
    )
    date_range = DayRange(day(1), day(length))
    matrix_df = coverage.presence_matrix(
        frame(LOCATIONS, [place(1), place(2)]), daily_df, date_range
    )
    flags = [int(day_number in present_days) for day_number in range(1, length + 1)]
    assert values(matrix_df, "location_id", "has_data", "days_present") == [
        (1, flags, sum(flags)),
        (2, [0] * length, 0),
    ]


def test_presence_pivot_has_one_column_per_selected_name(frame):
    locations_df = frame(
        LOCATIONS,
        [place(1, "St. Ives"), place(2, "Bay"), place(3, "Bay"), place(4, "Other")],
    )
    daily_df = frame(
        DAILY, [daily_row(1, 1, 5), daily_row(3, 2, 5), daily_row(4, 1, 5)]
    )
    matrix_df = coverage.pivot_presence_by_name(
        locations_df, daily_df, DayRange(day(1), day(2)), ["St. Ives", "Bay"]
    )
    assert matrix_df.columns == ["date", "St. Ives", "Bay"]
    assert values(matrix_df) == [(day(1), 1, 0), (day(2), 0, 1)]


def test_builds_features_for_increasing_series(frame):
    daily_df = frame(DAILY, make_daily_series(1, range(10, 100, 10)))
    assert values(
        features.build_training_examples(daily_df), *features.FEATURES, "target"
    ) == [
        (60, 50, 40, 60, 40, 80),
        (70, 60, 50, 70, 50, 90),
    ]
    assert values(features.build_latest_features(daily_df)) == [
        (1, day(9), 90, 80, 70, 60, 80, 60)
    ]


def test_scoring_features_match_training_features_for_same_date(frame):
    rows = [daily_row(1, i * 3, i * i) for i in range(12)] + [
        daily_row(1, 26, 500, True)
    ]
    examples_df = features.build_training_examples(frame(DAILY, rows)).drop(
        "target", "known_on"
    )
    as_of_df = frame(DAILY, [row for row in rows if row["date"] <= day(27)])
    assert values(features.build_latest_features(as_of_df)) == values(
        examples_df.filter(examples_df.date == day(27))
    )


def test_feature_plan_has_one_shuffle_and_one_window(spark, sample_dir):
    plan = physical_plan(
        features.build_training_examples(DAILY.read_from(spark, sample_dir))
    )
    assert (plan.count(") Exchange"), plan.count(") Window")) == (1, 1)
    assert "mean_aqi" not in plan


def test_dashboard_date_range_is_computed_before_location_filter(frame):
    locations_df = frame(LOCATIONS, [place(1, "Early"), place(2, "Late")])
    daily_df = frame(
        DAILY,
        make_daily_series(1, [5] * 25)
        + [daily_row(2, 30, 5, estimate=True), daily_row(99, 60, 5)],
    )
    trend_df = Dashboard(
        locations_df, daily_df, days_back=7, location_name="Early"
    ).trend()
    assert values(trend_df, "date") == [day(23), day(24), day(25)]


def test_interpolated_rows_count_as_actuals_unless_excluded(frame):
    dashboard = Dashboard(
        frame(LOCATIONS, [place(1)]),
        frame(DAILY, [daily_row(1, 1, 10), daily_row(1, 2, 20, True)]),
    )
    forecasts_df = frame(
        FORECASTS,
        [
            make_incoming_forecast(0, 1, 14, target_date=day(day_number))
            for day_number in (1, 2, 3)
        ],
    )
    assert values(dashboard.against_actuals(forecasts_df), "abs_error") == [4, 6]
    assert values(
        dashboard.against_actuals(forecasts_df, real_only=True), "abs_error"
    ) == [4]


def test_card_fields_come_from_single_forecast_row(frame):
    rows = [
        make_incoming_forecast(
            0, 1, 10, id=9, model_name="persistence", target_date=day(1)
        ),
        make_incoming_forecast(0, 1, 20, id=8, model_name=None),
        make_incoming_forecast(0, 2, 100, id=None, model_name=None),
    ]
    cards_df = build_forecast_cards(
        frame(FORECASTS, rows), frame(LOCATIONS, [place(1, "Bay"), place(2, "Bay")])
    )
    assert values(cards_df) == [("Bay", 2, day(2), 100, None, "Moderate", True)]


@pytest.mark.parametrize("days_back", [6, 181])
def test_dashboard_rejects_out_of_range_days_back(frame, days_back):
    with pytest.raises(ValueError):
        Dashboard(frame(LOCATIONS, []), frame(DAILY, []), days_back)
