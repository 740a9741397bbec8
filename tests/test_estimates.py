"""Test sketch-based approximate reports against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from airledger.plans import profile
from tests.compare import run_sql

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: int, sorted_values: list[int], quantile: float, rank_error: float
) -> None:
    count_below = bisect_left(sorted_values, estimate)
    count_at_or_below = bisect_right(sorted_values, estimate)
    assert count_below < count_at_or_below
    assert count_below <= (quantile + rank_error) * len(sorted_values)
    assert count_at_or_below >= (quantile - rank_error) * len(sorted_values)


@PARAMETRIZE_DATA_DIRS
def test_aqi_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = "SELECT location_id, pollutant, list(aqi ORDER BY aqi) AS aqis FROM observations GROUP BY ALL"
    aqis_by_group = {
        (row["location_id"], row["pollutant"]): row["aqis"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in profile.aqi_percentiles(spark, data_dir).collect():
        sorted_aqis = aqis_by_group.pop((row.location_id, row.pollutant))
        assert (row.readings, row.max_aqi) == (len(sorted_aqis), sorted_aqis[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p98, 0.98)):
            assert_is_quantile(estimate, sorted_aqis, quantile, 0.01)
    assert not aqis_by_group


@PARAMETRIZE_DATA_DIRS
def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT received_at::DATE AS date,
               list_sort(list(floor((epoch_us(received_at) - epoch_us(timestamp_utc)) / 1e6))) AS delays
        FROM (SELECT DISTINCT * FROM incoming_readings WHERE timestamp_utc IS NOT NULL)
        GROUP BY ALL"""
    delays_by_date = {
        row["date"]: row["delays"] for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in profile.arrival_delay_percentiles(spark, data_dir).collect():
        sorted_delays = delays_by_date.pop(row.received_date)
        assert (row.readings, row.beyond_lookback) == (
            len(sorted_delays),
            sum(delay > 48 * 3600 for delay in sorted_delays),
        )
        for estimate, quantile in (
            (row.p50_seconds, 0.5),
            (row.p90_seconds, 0.9),
            (row.p99_seconds, 0.99),
        ):
            assert_is_quantile(estimate, sorted_delays, quantile, 0.005)
    assert not delays_by_date


@PARAMETRIZE_DATA_DIRS
def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, timestamp_utc)::DATE AS start, count(*) AS readings,
               count(DISTINCT location_id) AS reporting_locations,
               count(DISTINCT (location_id, date_trunc('hour', timestamp_utc))) AS location_hours
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM observations)
        GROUP BY ALL"""
    counts_by_period = {
        (row["grain"], row["start"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in profile.coverage_estimate(spark, data_dir).collect():
        exact_counts = counts_by_period.pop((row.grain, row.period_start))
        assert row.readings == exact_counts["readings"]
        for column in ("reporting_locations", "location_hours"):
            assert row[column] == pytest.approx(exact_counts[column], rel=0.05, abs=2)
    assert not counts_by_period
