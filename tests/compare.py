"""Helpers to compare Spark and DuckDB results by column name, type and value, ignoring row order."""

from __future__ import annotations

import json
import math
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.session import run_concurrently
from airledger.sources.store import Store
from airledger.sources.tables import STORE_TABLES
from tests.rows import values


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_store_tables(store: Store) -> dict[str, list]:
    """Collect the committed rows of every table in the store, keyed by table name."""
    committed_store = Store(store.spark, store.root)
    read_tasks = {
        table.name: partial(values, committed_store.read(table))
        for table in STORE_TABLES
        if committed_store.has(table)
    }
    return dict(zip(read_tasks, run_concurrently(store.spark, read_tasks.values())))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    assert_same_table(result.toArrow(), expected.toArrow())


def assert_same_table(result: pa.Table, expected: pa.Table) -> None:
    assert _describe_schema(result) == _describe_schema(expected)
    assert result.num_rows == expected.num_rows
    for result_row, expected_row in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert all(
            map(_values_equal, result_row, expected_row)
        ), f"{result_row} is not {expected_row}"


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns):
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        columns.append(
            [_canonical_json(value) for value in values]
            if name == "raw_json"
            else values
        )
    sort_key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table.schema[i].type)
    )
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices],
    )


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
