"""Tests for the store's atomic transactions, snapshot isolation and partition pruning."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from airledger.jobs.setup import (
    MAX_FOLDERS_PER_DAY,
    create_tables,
    partition_tables_by_day,
    compact_day_partitions,
)
from airledger.operators.calendar import DayRange, prune_day_partitions
from airledger.sources.store import Store
from airledger.sources.tables import (
    ALERT_STATE,
    CORE_TABLES,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
)
from tests.compare import assert_same_rows, physical_plan
from tests.probes import corrupt_input_files, work_of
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


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def get_day_partitions(paths) -> set[str]:
    return {Path(path).parent.name for path in paths}


def test_unwritten_table_is_empty(store):
    df = store.read(OBSERVATIONS)
    assert (df.count(), dict(df.dtypes)) == (0, OBSERVATIONS.types)


def test_create_tables_preserves_existing_data(store, frame, awkward_dir):
    store.write(LOCATIONS, frame(LOCATIONS, [place(500)]))
    create_tables(store, awkward_dir)
    assert all(reopen_store(store).has(table) for table in CORE_TABLES)
    assert values(store.read(LOCATIONS), "id") == [500]


def test_create_tables_rejects_missing_source_dir(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        create_tables(store, str(tmp_path / "nowhere"))


def test_latest_upsert_replaces_entire_row(store, frame):
    store.write(
        DAILY, frame(DAILY, [daily_row(1, 1, 10, estimate=True), daily_row(1, 2, 20)])
    )
    with store.transaction():
        store.write(DAILY, frame(DAILY, [daily_row(1, 1, 11), daily_row(1, 3, 30)]))
        store.write(DAILY, frame(DAILY, [daily_row(1, 1, None)]))
    rows = values(reopen_store(store).read(DAILY), "date", "max_aqi", "is_interpolated")
    assert rows == [(day(1), None, False), (day(2), 20, False), (day(3), 30, False)]


def test_insert_treats_null_keys_as_equal(store, frame):
    store.insert(
        OBSERVATIONS, frame(OBSERVATIONS, [reading(1, 1, at(1), 40, pollutant=None)])
    )
    batch_df = frame(
        OBSERVATIONS,
        [
            reading(2, 1, at(1), 55, pollutant=None),
            reading(3, 1, at(1), 60, pollutant=""),
        ],
    )
    assert values(store.insert(OBSERVATIONS, batch_df).rows, "aqi") == [60]
    assert values(store.read(OBSERVATIONS), "aqi") == [40, 60]


def test_write_rejects_missing_key_columns(store, frame):
    with pytest.raises(ValueError, match="date"):
        store.write(DAILY, frame(DAILY, [daily_row(1, 1, 10)]).drop("date"))


def test_uncommitted_writes_are_invisible_to_other_readers(store, frame):
    with store.transaction():
        store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
        store.write(DAILY, frame(DAILY, [daily_row(1, 1, 10)]))
        assert store.read(LOCATIONS).count() == 1
        assert reopen_store(store).read(LOCATIONS).count() == 0
    assert [
        reopen_store(store).read(table).count() for table in (LOCATIONS, DAILY)
    ] == [1, 1]


def test_failed_write_rolls_back_transaction(store, frame):
    failing_df = store.spark.range(4).select(
        col("id").alias("location_id"),
        when(col("id") == 3, raise_error("lost")).alias("in_alert"),
    )
    with pytest.raises(PySparkException), store.transaction():
        store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
        store.write_all(
            {DAILY: frame(DAILY, [daily_row(1, 1, 10)]), ALERT_STATE: failing_df}
        )
    for reader in (store, reopen_store(store)):
        assert [
            reader.read(table).count() for table in (LOCATIONS, DAILY, ALERT_STATE)
        ] == [0, 0, 0]


def test_conflicting_commit_fails_without_changing_data(store, frame):
    with pytest.raises(FileExistsError), store.transaction():
        store.write(LOCATIONS, frame(LOCATIONS, [place(1)]))
        reopen_store(store).write(LOCATIONS, frame(LOCATIONS, [place(2)]))
    assert values(reopen_store(store).read(LOCATIONS), "id") == [2]


def test_write_starts_from_latest_commit(store, frame):
    for aqi in (1, 2):
        reopen_store(store).write(DAILY, frame(DAILY, [daily_row(1, 1, aqi)]))
    store.write(DAILY, frame(DAILY, [daily_row(2, 1, 3)]))
    assert values(reopen_store(store).read(DAILY), "max_aqi") == [2, 3]


def test_snapshot_is_unaffected_by_later_writes(store, frame):
    store.write(DAILY, frame(DAILY, [daily_row(1, 1, 10)]))
    snapshot_df = store.read(DAILY)
    store.write(DAILY, frame(DAILY, [daily_row(1, 1, 99)]))
    store.clear(DAILY)
    assert store.read(DAILY).isEmpty()
    assert values(snapshot_df, "max_aqi") == [10]


def test_partitioning_preserves_rows_and_source_files(
    awkward_store, awkward_dir, frame
):
    source_bytes = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    awkward_store.write_all(
        {
            DAILY: frame(DAILY, [daily_row(1, 10, 7)]),
            OBSERVATIONS: frame(OBSERVATIONS, [reading(1, 1, at(9), 7)]),
            FORECASTS: frame(
                FORECASTS, [make_incoming_forecast(1, 1, 7, model_name=None)]
            ),
            ALERT_STATE: frame(ALERT_STATE, [{"location_id": 1, "in_alert": False}]),
        }
    )
    snapshots = {table: awkward_store.read(table) for table in CORE_TABLES}
    partition_tables_by_day(awkward_store)
    for table, snapshot_df in snapshots.items():
        assert_same_rows(reopen_store(awkward_store).read(table), snapshot_df)
        assert all(
            awkward_store.root in path
            for path in awkward_store.read(table).inputFiles()
        )
    assert get_day_partitions(
        awkward_store.read(OBSERVATIONS, [DayRange(day(9), day(9))]).inputFiles()
    ) == {"day=2026-05-09"}
    assert {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    } == source_bytes


def test_upsert_does_not_read_or_rewrite_other_partitions(store, frame):
    store.write(
        DAILY,
        frame(DAILY, make_daily_series(1, [1, 2, 3]) + make_daily_series(2, [1, 2, 3])),
    )
    other_files = store.read(
        DAILY, [DayRange(day(1), day(1)), DayRange(day(3))]
    ).inputFiles()
    backups = {
        Path(path.removeprefix("file://")): Path(
            path.removeprefix("file://")
        ).read_bytes()
        for path in other_files
    }
    for path in backups:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    store.write(DAILY, frame(DAILY, [daily_row(1, 2, 20), daily_row(3, 4, 40)]))
    store.write(DAILY, frame(DAILY, []))

    for path, original_bytes in backups.items():
        path.write_bytes(original_bytes)
    assert get_day_partitions(
        set(store.read(DAILY).inputFiles()) - set(other_files)
    ) == {"day=2026-05-02", "day=2026-05-04"}
    assert values(store.read(DAILY), "max_aqi") == [1, 1, 2, 3, 3, 20, 40]


def test_upserted_table_is_read_without_join(awkward_store, frame):
    unchanged_aqis = values(
        awkward_store.read(DAILY).filter(f"location_id != 1 OR date != '{day(10)}'"),
        "max_aqi",
    )
    awkward_store.write(DAILY, frame(DAILY, [daily_row(1, 10, 2**31 - 1)]))
    daily_df = awkward_store.read(DAILY)
    assert values(daily_df, "max_aqi") == [*unchanged_aqis, 2**31 - 1]
    assert get_day_partitions(
        path for path in daily_df.inputFiles() if awkward_store.root in path
    ) == {"day=2026-05-10"}
    assert "Join" not in physical_plan(daily_df) and "Exchange" not in physical_plan(
        daily_df
    )


def test_upsert_into_unpartitioned_table(store, frame):
    store.write(
        ALERT_STATE,
        frame(
            ALERT_STATE,
            [{"location_id": loc_id, "in_alert": False} for loc_id in (1, 2)],
        ),
    )
    store.write(ALERT_STATE, frame(ALERT_STATE, [{"location_id": 2, "in_alert": True}]))
    assert values(store.read(ALERT_STATE), "location_id", "in_alert") == [
        (1, False),
        (2, True),
    ]


def test_lay_out_compacts_only_fragmented_partitions(store, frame):
    for rows in (
        [],
        [reading(1, 1, at(1), 40), reading(2, 1, at(2, 23.5), 50)],
        [reading(3, 1, at(2), 60)],
    ):
        store.write(OBSERVATIONS, frame(OBSERVATIONS, rows))
    files_before = set(store.read(OBSERVATIONS).inputFiles())
    store.lay_out(OBSERVATIONS)
    files_after = set(store.read(OBSERVATIONS).inputFiles())
    assert (len(files_after), get_day_partitions(files_before & files_after)) == (
        2,
        {"day=2026-05-01"},
    )
    assert values(store.read(OBSERVATIONS, [DayRange(day(2))]), "aqi") == [50, 60]
    assert store.read(OBSERVATIONS, []).isEmpty()


def test_day_filters_are_pushed_down_to_source_scan(awkward_store):
    plan = physical_plan(
        awkward_store.read(OBSERVATIONS, [DayRange(day(15))]).select("aqi")
    )
    assert "GreaterThanOrEqual(timestamp_utc" in plan
    assert "raw_json" not in plan


def test_publish_replaces_existing_output(store, frame):
    with pytest.raises(FileNotFoundError):
        store.output_path("places")
    store.publish("places", frame(LOCATIONS, [place(1)]))
    store.publish("places", frame(LOCATIONS, [place(2)]))
    assert reopen_store(store).outputs() == ["places"]
    assert values(
        store.spark.read.parquet(reopen_store(store).output_path("places")), "id"
    ) == [2]


def count_written_rows(store: Store, table) -> int:
    """Count all rows ever written to the table's day partitions, including superseded rows."""
    parquet_files = Path(store.root, "tables", table.name).glob(
        "write=*/day=*/*.parquet"
    )
    return sum(pq.read_metadata(path).num_rows for path in parquet_files)


def test_append_to_updatable_table_writes_only_new_rows(awkward_store, frame):
    existing_df = awkward_store.read(DAILY)
    new_df = frame(DAILY, [daily_row(777, day_num, 5) for day_num in range(1, 17)])
    result = awkward_store.append(DAILY, new_df)
    assert (result.count, result.days) == (16, set(map(day, range(1, 17))))
    assert count_written_rows(awkward_store, DAILY) == 16
    assert_same_rows(reopen_store(awkward_store).read(DAILY), existing_df.union(new_df))


def test_upsert_rewrites_only_partitions_with_updated_rows(store, frame):
    store.write(
        DAILY,
        frame(DAILY, make_daily_series(1, [1, 2, 3]) + make_daily_series(2, [1, 2, 3])),
    )
    files_before = set(store.read(DAILY).inputFiles())
    unchanged = daily_row(1, 1, 1)
    new_rows = [daily_row(3, 1, 7), daily_row(3, 2, 8)]
    updated = daily_row(1, 3, None)
    assert store.write(DAILY, frame(DAILY, [unchanged, *new_rows, updated])).count == 4
    assert get_day_partitions(files_before - set(store.read(DAILY).inputFiles())) == {
        "day=2026-05-03"
    }
    assert count_written_rows(store, DAILY) == 6 + len(new_rows) + 2
    assert values(store.read(DAILY), "max_aqi") == [None, 1, 1, 2, 2, 3, 7, 8]


def test_large_partition_files_are_rewritten_without_shuffle(
    store, monkeypatch, no_automatic_broadcasts
):
    monkeypatch.setattr("airledger.sources.store.LARGE_FILE_BYTES", 0)
    daily_df = store.spark.range(20_000).selectExpr(
        "id AS location_id", "DATE '2026-05-01' AS date", "1 AS max_aqi"
    )
    store.append(DAILY, daily_df)
    with work_of(store.spark) as metrics:
        store.write(
            DAILY, daily_df.filter("location_id < 3").withColumn("max_aqi", lit(2))
        )
    assert metrics.shuffled_rows < 100
    assert values(store.read(DAILY).groupBy("max_aqi").count()) == [(1, 19_997), (2, 3)]


def test_write_counts_rows_without_extra_job(store):
    with work_of(store.spark) as metrics:
        assert store.write(LOCATIONS, store.spark.range(50)).count == 50
    assert metrics.jobs == 1


def test_overwrite_modifies_only_changed_partitions(store, frame):
    store.write(DAILY, frame(DAILY, make_daily_series(1, [1, 2, 3, 4])))
    files_before = set(store.read(DAILY).inputFiles())
    expected_df = frame(
        DAILY,
        make_daily_series(1, [1, 2, 30])
        + [daily_row(1, 2, 2), daily_row(2, 5, 5), daily_row(2, 5, 5)],
    )
    assert store.overwrite(DAILY, expected_df) == {day(2), day(3), day(4), day(5)}
    assert_same_rows(reopen_store(store).read(DAILY), expected_df)
    assert get_day_partitions(files_before & set(store.read(DAILY).inputFiles())) == {
        "day=2026-05-01",
        "day=2026-05-02",
    }
    assert store.overwrite(DAILY, expected_df) == set()


@pytest.mark.parametrize("table", [DAILY, ALERT_STATE], ids=lambda table: table.name)
def test_overwrite_removes_rows_backed_by_source_files(awkward_store, table):
    expected_df = awkward_store.read(table).filter("location_id = 1")
    awkward_store.overwrite(table, expected_df)
    assert_same_rows(reopen_store(awkward_store).read(table), expected_df)


def test_day_filters_and_joins_prune_partitions(store, frame, no_automatic_broadcasts):
    store.write(DAILY, frame(DAILY, make_daily_series(1, range(40))))
    partitioned_df = store.by_day(DAILY)
    selected_days = range(1, 41, 2)
    corrupt_input_files(store.layout(DAILY).rows_on(set(map(day, range(2, 41, 2)))))
    filter_df = frame(DAILY, [daily_row(9, day_num, 0) for day_num in selected_days])
    assert values(
        prune_day_partitions(partitioned_df, filter_df, "date"), "day"
    ) == list(map(day, selected_days))
    assert values(partitioned_df.filter(col("day") == day(3)), "max_aqi") == [2]


def test_compaction_limits_folder_count_without_rewriting_largest_folder(store):
    def make_readings(count: int):
        timestamp_expr = (
            "timestamp_seconds(1777593600 + id % 2 * 86400) AS timestamp_utc"
        )
        return store.spark.range(count, numPartitions=1).selectExpr(
            "id AS location_id", timestamp_expr
        )

    bulk_files = set(store.write(OBSERVATIONS, make_readings(20_000)).rows.inputFiles())
    for _ in range(50):
        store.write(OBSERVATIONS, make_readings(2))
        compact_day_partitions(store)
        assert (
            max(map(len, store.layout(OBSERVATIONS).folders_per_day().values()))
            <= MAX_FOLDERS_PER_DAY
        )
    stored_df = reopen_store(store).read(OBSERVATIONS)
    assert stored_df.count() == 20_100 and bulk_files <= set(stored_df.inputFiles())
