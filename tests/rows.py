"""Helpers for building test rows and collecting DataFrames as Python values."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airledger.sources import tables
from airledger.sources.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Maps each table in a data directory to its store-only columns, which the input files omit.
_FOLDER_TABLES = {
    tables.LOCATIONS: (),
    tables.NEW_LOCATIONS: (),
    tables.COUNTIES: (),
    tables.CURRENT_RESPONSES: (),
    tables.HISTORY_RESPONSES: (),
    tables.INCOMING_READINGS: (),
    tables.INCOMING_FORECASTS: (),
    tables.OBSERVATIONS: ("source", "received_at"),
    tables.DAILY: ("readings",),
    tables.DAILY_LEGACY: ("is_interpolated",),
    tables.FORECASTS: ("last_seq",),
    tables.ALERT_STATE: ("last_seq",),
}


def day(number: int) -> date:
    """Return the given day of May 2026; out-of-range numbers roll over into earlier or later months."""
    return date(2026, 4, 30) + timedelta(days=number)


def at(number: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp for the given hour of :func:`day`."""
    return datetime(2026, 4, 30, tzinfo=timezone.utc) + timedelta(
        days=number, hours=hour
    )


def place(location_id: int, name: str | None = None) -> dict:
    return {"id": location_id, "name": name or f"Place {location_id}"}


def reading(
    seq: int,
    location_id: int | None,
    observed_at: datetime | None,
    aqi: int | None,
    **overrides,
) -> dict:
    """Build a row for either the incoming readings table or the observations table."""
    row = {
        "location_id": location_id,
        "timestamp_utc": observed_at,
        "aqi": aqi,
        "pollutant": "PM2.5",
    }
    return {
        "id": seq,
        "ingest_seq": seq,
        "received_at": observed_at or at(1),
        **row,
        **overrides,
    }


def daily_row(
    location_id: int,
    number: int,
    max_aqi: int | None,
    estimate: bool = False,
    **overrides,
) -> dict:
    return {
        "location_id": location_id,
        "date": day(number),
        "max_aqi": max_aqi,
        "is_interpolated": estimate,
        **overrides,
    }


def make_daily_series(
    location_id: int, aqi_values: Sequence[int | None], first_day: int = 1
) -> list[dict]:
    """Build non-interpolated daily rows for consecutive days."""
    return [
        daily_row(location_id, day_number, aqi)
        for day_number, aqi in enumerate(aqi_values, first_day)
    ]


def make_incoming_forecast(
    seq: int, location_id: int, aqi: int | None, **overrides
) -> dict:
    """Build an incoming random forest forecast with a run time ``seq`` hours into the month."""
    row = {
        "ingest_seq": seq,
        "run_at": at(1, seq),
        "location_id": location_id,
        "target_date": day(2),
    }
    return {**row, "model_name": "random_forest_v1", "forecast_aqi": aqi, **overrides}


def feed_record(observed_at: datetime, aqi: object, /, **overrides) -> dict:
    """Build an hourly feed record."""
    record = {
        "DateObserved": observed_at.date().isoformat(),
        "HourObserved": observed_at.hour,
        "ParameterName": "PM2.5",
    }
    return {**record, "AQI": aqi, **overrides}


def response(
    seq: int,
    location_id: int | None,
    body: object,
    fetched_at: datetime = at(16, 23),
    **overrides,
) -> dict:
    """Build a raw response row, serializing ``body`` as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "ingest_seq": seq,
        "location_id": location_id,
        "fetched_at": fetched_at,
        "body": body_text,
        **overrides,
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, nulls first. A single column yields scalars."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def arrow_table(column_types: Mapping[str, str], rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for table, store_only_columns in _FOLDER_TABLES.items():
        column_types = {
            name: dtype
            for name, dtype in table.types.items()
            if name not in store_only_columns
        }
        rows = rows_by_table.get(table, [])
        if table in (tables.DAILY, tables.DAILY_LEGACY):
            column_types, rows = {"id": "bigint", **column_types}, [
                {"id": index, **row} for index, row in enumerate(rows)
            ]
        pq.write_table(arrow_table(column_types, rows), table.path_in(data_dir))
    return str(data_dir)
