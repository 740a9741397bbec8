"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from airledger.jobs.setup import create_tables
from airledger.session import build_session
from airledger.sources.store import Store
from airledger.sources.tables import INCOMING_READINGS
from airledger.streaming.micro_batches import read_landing
from tests.awkward import generate_edge_case_tables
from tests.rows import arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("airledger tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables for 200 locations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many nulls, duplicates, ties and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so Spark plans joins as it does for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame with a table's schema from dicts. Omitted columns are null."""
    return lambda table, rows: spark.createDataFrame(arrow_table(table.types, rows))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward_store(store, awkward_dir) -> Store:
    """Return a store initialized from the edge-case tables."""
    create_tables(store, awkward_dir)
    return store


@pytest.fixture
def land(spark, frame, tmp_path):
    """Return a function that appends rows (readings by default) to a landing directory and reads it as a stream."""

    def append_rows(*rows, table=INCOMING_READINGS):
        frame(table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return read_landing(spark, table, str(tmp_path / "landing"))

    return append_rows
