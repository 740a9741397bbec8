"""Global row numbering, range blocks and date ranges."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from airledger.operators.calendar import (
    DayRange,
    build_covering_ranges,
    split_days_by_row_count,
)
from airledger.operators.ordering import number_rows, with_range_blocks
from tests.compare import physical_plan
from tests.rows import arrow_table, day, values


@pytest.mark.parametrize("size", [0, 1, 5, 400])
def test_row_numbers_match_global_sort_order(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(size)
    rows = [
        {"name": rng.choice(["hot", "hot", "", "Z", "é"]), "id": i}
        for i in rng.sample(range(999), size)
    ]
    unsorted_df = session.createDataFrame(
        arrow_table({"name": "string", "id": "int"}, rows)
    )

    numbered_df, row_count = number_rows(unsorted_df, "name", desc("id"))

    sorted_rows = sorted(rows, key=lambda row: (row["name"], -row["id"]))
    assert row_count == size
    assert values(numbered_df) == [
        (row_number, row["name"], row["id"])
        for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_range_blocks_are_ordered_and_balanced_despite_outlier(spark):
    df = spark.range(1000).union(spark.range(2**62, 2**62 + 1))
    block_ids = [block_id for _, block_id in values(with_range_blocks(df, "id", 10))]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) <= 125


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 60)), st.integers(1, 8))
def test_ranges_cover_all_days_and_merge_only_across_smallest_gaps(
    day_numbers, max_ranges
):
    ranges = build_covering_ranges(map(day, day_numbers), max_ranges)
    assert len(ranges) <= max_ranges
    assert all(
        any(day(day_number) in day_range for day_range in ranges)
        for day_number in day_numbers
    )
    gaps = sorted(
        (current - previous - 1 for previous, current in pairwise(sorted(day_numbers))),
        reverse=True,
    )
    assert sum(map(len, ranges)) == len(day_numbers) + sum(gaps[max_ranges - 1 :])


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 90).map(day), st.integers(1, 50)),
    st.integers(0, 300),
)
def test_split_by_row_count_covers_all_days_and_caps_rows_in_sparse_days(
    rows_per_day, max_rows
):
    dense_ranges, sparse_ranges = split_days_by_row_count(rows_per_day, max_rows)
    sparse_days = [
        date
        for date in rows_per_day
        if not any(date in day_range for day_range in dense_ranges)
    ]
    assert all(
        any(date in day_range for day_range in sparse_ranges) for date in sparse_days
    )
    assert sum(rows_per_day[date] for date in sparse_days) <= max_rows


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DayRange(day(2), day(1))
