"""Default run time, calendar and working store setup shared by the named queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from airledger.jobs.setup import register_existing_tables
from airledger.operators.calendar import DayRange
from airledger.session import new_scratch_path
from airledger.sources.store import Store
from airledger.sources.tables import Table

# The input tables are a snapshot, so queries use an explicit run time instead of the system clock.
RUN_AT = datetime(2026, 5, 17, tzinfo=timezone.utc)
CALENDAR = DayRange(date(2025, 12, 10), date(2026, 5, 16))


def create_working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared directory and register ``tables`` from ``data_dir`` without copying them."""
    store = Store(spark, new_scratch_path(spark, "store"))
    register_existing_tables(store, data_dir, tables)
    return store
