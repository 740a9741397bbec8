"""Query scans and shuffles with automatic broadcast joins disabled to simulate large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import udf

from airledger.operators import alerts
from airledger.sources.tables import ALERT_STATE, INCOMING_FORECASTS
from tests.compare import physical_plan
from tests.named_queries import QUERIES
from tests.rows import make_incoming_forecast

pytestmark = pytest.mark.usefixtures("no_automatic_broadcasts")


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("readings_to_forecast", "observations", "timestamp_utc"),
        ("ingest_accounting", "observations", "timestamp_utc"),
        ("ignored_revisions", "observations", "timestamp_utc"),
        ("location_trend", "daily_aggregates", "date"),
    ],
)
def test_time_filter_is_pushed_down_to_every_large_table_scan(
    spark, sample_dir, name, table, column
):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    filters_per_scan = re.findall(rf"/{table}\.parquet\]\n(.*)", plan)
    assert filters_per_scan and all(
        f"GreaterThanOrEqual({column}" in pushed_filters
        for pushed_filters in filters_per_scan
    )


@pytest.mark.parametrize("busy_rows", [5, 1000])
def test_alert_replay_evaluates_each_forecast_once(spark, frame, busy_rows):
    call_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_calls(aqi):
        call_count.add(1)
        return aqi

    forecasts_df = frame(
        INCOMING_FORECASTS,
        [make_incoming_forecast(seq, min(seq, 3), 90 + seq) for seq in range(20)],
    )
    forecasts_df = forecasts_df.withColumn(
        "forecast_aqi", count_calls.asNondeterministic()("forecast_aqi")
    )
    transitions_df = alerts.compute_transitions(
        forecasts_df.filter("forecast_aqi > 0"),
        frame(ALERT_STATE, []),
        busy_rows=busy_rows,
    )
    assert len(transitions_df.collect()) == call_count.value == 20
