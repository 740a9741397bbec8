"""Create a store, load its locations and run table maintenance."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airledger.functions.times import utc_date
from airledger.operators.calendar import collect_day_ranges
from airledger.operators.daily import with_estimate_flag
from airledger.operators.keys import FORECAST_KEY
from airledger.operators.locations import validate_incoming_locations
from airledger.operators.profile import key_audit
from airledger.session import run_concurrently
from airledger.sources import files
from airledger.sources.store import Store, WriteStats
from airledger.sources.tables import (
    ALERT_STATE,
    CORE_TABLES,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OBSERVATIONS,
    REJECTED_LOCATIONS,
    STORE_TABLES,
    Table,
)

# Recurring jobs compact a day partition once it has more folders than this.
MAX_FOLDERS_PER_DAY = 16


def create_tables(store: Store, source_folder: str | None = None) -> None:
    """Create the five core tables if they do not exist, leaving existing ones unchanged.

    A table found in ``source_folder`` as ``<name>.parquet`` is initialized from that data without copying it.
    """
    with store.transaction():
        if source_folder is not None:
            if not files.exists(store.spark, source_folder):
                raise FileNotFoundError(source_folder)
            source_tables = [
                table
                for table in CORE_TABLES
                if files.exists(store.spark, table.path_in(source_folder))
            ]
            register_existing_tables(store, source_folder, source_tables)
        for table in CORE_TABLES:
            store.create(table)


def import_store(store: Store, source_folder: str) -> DataFrame:
    """Atomically copy the five core tables from ``source_folder`` into day partitions and audit the copy.

    Tables already in the store are not copied again. Publishes and returns ``store_audit``.
    """
    with store.transaction():
        create_tables(store, source_folder)
        partition_tables_by_day(store)
        audits = [
            key_audit(
                store.read(table),
                list(key_cols),
                date_col,
                value_col,
                store.read(LOCATIONS),
            ).select(lit(table.name).alias("table_name"), "*")
            for table, key_cols, date_col, value_col in (
                (LOCATIONS, LOCATIONS.key, None, None),
                (OBSERVATIONS, OBSERVATIONS.key, utc_date("timestamp_utc"), "aqi"),
                (DAILY, DAILY.key, col("date"), "max_aqi"),
                (FORECASTS, FORECAST_KEY, col("target_date"), "forecast_aqi"),
                (ALERT_STATE, ALERT_STATE.key, None, "last_forecast_aqi"),
            )
        ]
        return store.publish("store_audit", reduce(DataFrame.union, audits))


def register_existing_tables(
    store: Store, source_folder: str, tables: Iterable[Table]
) -> None:
    """Create any of ``tables`` that do not exist, backed by their data in ``source_folder``."""
    with store.transaction():
        for table in tables:
            store.create(table, table.path_in(source_folder))


def seed_locations(store: Store, incoming_df: DataFrame) -> WriteStats:
    """Insert and return the incoming locations with new IDs. Existing locations are never updated.

    Rows missing an ID or a name go to the ``rejected_locations`` table.
    """
    valid_df, rejected_df = validate_incoming_locations(incoming_df)
    with store.transaction():
        create_tables(store)
        write_stats = store.write_all(
            {
                LOCATIONS: store.absent(LOCATIONS, valid_df),
                REJECTED_LOCATIONS: store.absent(REJECTED_LOCATIONS, rejected_df),
            }
        )
    return write_stats[LOCATIONS]


def migrate_legacy_days(store: Store, legacy_df: DataFrame) -> WriteStats:
    """Insert daily rows that predate the estimate flag, skipping days already in the store."""
    return store.insert(
        DAILY, with_estimate_flag(legacy_df), collect_day_ranges(legacy_df, "date")
    )


def partition_tables_by_day(store: Store) -> None:
    """Partition every table into one folder per day to make reads cheaper."""
    with store.transaction():
        run_concurrently(
            store.spark, [partial(store.lay_out, table) for table in STORE_TABLES]
        )


def compact_day_partitions(
    store: Store, max_folders: int = MAX_FOLDERS_PER_DAY
) -> None:
    """Compact the small folders of each day partition that has more than ``max_folders``, in every table.

    Runs after every command, scheduled run and micro-batch, so the manifest grows with the number of
    days rather than writes. This is usually a no-op that triggers no Spark job.
    """
    with store.transaction():
        for table in STORE_TABLES:
            store.merge_folders(table, max_folders)
