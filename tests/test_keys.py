"""Key matching and deduplication, including the efficiency of their physical plans."""

from __future__ import annotations

import pytest

from airledger.operators.keys import (
    READING_KEY,
    keep_first_per_key,
    keep_last_per_key,
    filter_new_rows,
)
from airledger.sources.tables import OBSERVATIONS
from tests.compare import physical_plan
from tests.rows import arrow_table, at, reading, values


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def make_readings_df(session, rows):
    return session.createDataFrame(arrow_table(OBSERVATIONS.types, rows))


def test_pollutant_key_uses_null_safe_equality(session):
    existing_rows = [reading(1, 1, at(1), 5, pollutant=None)] * 3 + [
        reading(2, 2, at(1), 5, pollutant="")
    ]
    batch = [
        reading(3, location_id, at(1), 9, pollutant=pollutant)
        for location_id in (1, 2)
        for pollutant in (None, "", "null")
    ]
    new_df = filter_new_rows(
        make_readings_df(session, batch),
        make_readings_df(session, existing_rows),
        READING_KEY,
    )
    assert new_df.columns == list(OBSERVATIONS.types)
    assert values(new_df, "location_id", "pollutant") == [
        (1, ""),
        (1, "null"),
        (2, None),
        (2, "null"),
    ]


def test_existing_keys_are_pre_aggregated_and_shuffled_once(session):
    existing_df = session.range(10**12).selectExpr(
        "id AS location_id",
        "timestamp_seconds(id % 99) AS timestamp_utc",
        "string(id % 3) AS pollutant",
    )
    plan = physical_plan(
        filter_new_rows(
            make_readings_df(session, [reading(1, 1, at(1), 5)]),
            existing_df,
            READING_KEY,
        )
    )
    plan_above_scan = plan[: plan.index("Range")]
    *_, map_stage = stages = plan_above_scan.split(" Exchange ")
    assert len(stages) <= 3 and "HashAggregate" in map_stage
    can_broadcast = session.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("BroadcastHashJoin LeftSemi" in map_stage) == can_broadcast


def test_deduplication_keeps_one_intact_row_per_key_using_partial_aggregation(frame):
    df = frame(
        OBSERVATIONS,
        [
            reading(2, 1, at(1), 9, category="Good"),
            reading(1, 1, at(1), 5, category=None),
        ],
    )
    first_df = keep_first_per_key(df, READING_KEY, "id")
    assert values(first_df, "aqi", "category") == [(5, None)]
    assert values(keep_last_per_key(df, READING_KEY, "id"), "aqi", "category") == [
        (9, "Good")
    ]
    assert "partial_min_by" in physical_plan(first_df)
