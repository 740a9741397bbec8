"""The declared schema of every table that is read or written.

Schemas are never inferred from files. A column missing from older files is read as null, so
external tables can be imported without being rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.keys import (
    DAY_KEY,
    FORECAST_KEY,
    LOCATION_KEY,
    READING_KEY,
    Key,
)
from airledger.session import configure_session, repartition_across_cores


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and storage options.

    ``key`` identifies a row. Writes to an ``updatable`` table are upserts on that key; other tables
    are append-only. ``time_column`` is used for partitioning and partition pruning.
    Tables marked ``costly_to_parse`` are repartitioned across all cores on read.
    """

    name: str
    types: dict[str, str]
    key: Key | None = None
    time_column: str | None = None
    updatable: bool = False
    costly_to_parse: bool = False

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def id_column(self) -> str:
        """The first column, which is a core table's numeric row ID in a database."""
        return next(iter(self.types))

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the files at ``path`` with this table's schema."""
        df = (
            configure_session(spark)
            .read.format(file_format)
            .schema(self.schema)
            .load(path)
        )
        return repartition_across_cores(df) if self.costly_to_parse else df

    def path_in(self, folder: str) -> str:
        """Return this table's path within a folder of Parquet tables."""
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def read_from(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from a folder of Parquet tables."""
        return self.read(spark, self.path_in(folder))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema, filling missing optional columns with null."""
        input_columns = set(df.columns)
        if self.key and (missing_columns := set(self.key.required) - input_columns):
            raise ValueError(
                f"rows for {self.name} lack the key columns {sorted(missing_columns)}"
            )
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return self.conform(
            spark.range(0).selectExpr(*(f"NULL AS {name}" for name in self.types))
        ).limit(0)


_READING_TYPES = {
    "location_id": "bigint",
    "timestamp_utc": "timestamp",
    "pollutant": "string",
    "aqi": "int",
    "category": "string",
    "raw_json": "string",
}
_LOCATION_TYPES = {
    "id": "bigint",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
}
_DAY_TYPES = {
    "location_id": "bigint",
    "date": "date",
    "max_aqi": "int",
    "mean_aqi": "double",
    "min_aqi": "int",
    "is_interpolated": "boolean",
}
_FORECAST_TYPES = {
    "location_id": "bigint",
    "target_date": "date",
    "model_name": "string",
    "forecast_aqi": "int",
}

READING_COLUMNS = list(_READING_TYPES)
DAY_COLUMNS = list(_DAY_TYPES)
DAY_METRICS = [name for name in _DAY_TYPES if name != "is_interpolated"]
FORECAST_COLUMNS = list(_FORECAST_TYPES)

# Input tables. ``ingest_seq`` is the arrival order, and a row may be delivered more than once.

NEW_LOCATIONS = Table("new_locations", {"line_no": "bigint", **_LOCATION_TYPES})
COUNTIES = Table(
    "counties", {"location_id": "bigint", "state": "string", "county": "string"}
)
DAILY_LEGACY = Table("daily_legacy", _DAY_TYPES)
CURRENT_RESPONSES = Table(
    "current_responses",
    {
        "ingest_seq": "bigint",
        "location_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
    costly_to_parse=True,
)
HISTORY_RESPONSES = Table(
    "history_responses",
    {**CURRENT_RESPONSES.types, "request_date": "date", "param_code": "string"},
    costly_to_parse=True,
)
INCOMING_READINGS = Table(
    "incoming_readings",
    {"ingest_seq": "bigint", "received_at": "timestamp", **_READING_TYPES},
)
INCOMING_FORECASTS = Table(
    "incoming_forecasts",
    {"ingest_seq": "bigint", "run_at": "timestamp", **_FORECAST_TYPES},
)

# Core tables. Imported rows keep their original ``id``; it is null for new rows.
# ``last_seq`` is the ``ingest_seq`` of the last delivered forecast that was applied to a row.

LOCATIONS = Table("locations", _LOCATION_TYPES, Key(("id",)))
OBSERVATIONS = Table(
    "observations",
    {"id": "bigint", **_READING_TYPES, "source": "string", "received_at": "timestamp"},
    READING_KEY,
    time_column="timestamp_utc",
)
DAILY = Table(
    "daily_aggregates",
    {"id": "bigint", **_DAY_TYPES, "readings": "bigint"},
    DAY_KEY,
    time_column="date",
    updatable=True,
)
FORECASTS = Table(
    "forecasts",
    {
        "id": "bigint",
        **_FORECAST_TYPES,
        "created_at": "timestamp",
        "last_seq": "bigint",
    },
    Key(FORECAST_KEY.required, nullable=(*FORECAST_KEY.nullable, "id")),
    time_column="target_date",
    updatable=True,
)
ALERT_STATE = Table(
    "alert_state",
    {
        "location_id": "bigint",
        "in_alert": "boolean",
        "alert_started_at": "timestamp",
        "last_forecast_aqi": "int",
        "last_seq": "bigint",
    },
    LOCATION_KEY,
    updatable=True,
)
CORE_TABLES = (LOCATIONS, OBSERVATIONS, DAILY, FORECASTS, ALERT_STATE)

# Auxiliary tables written by jobs.

OUTBOX = Table(
    "outbox",
    {
        "ingest_seq": "bigint",
        "location_id": "bigint",
        "run_at": "timestamp",
        "target_date": "date",
        "forecast_aqi": "int",
        "event": "string",
        "subject": "string",
        "body": "string",
    },
    time_column="run_at",
)
ALERT_LOG = Table(
    "alert_log",
    {
        "run_at": "timestamp",
        "kind": "string",
        "ingest_seq": "bigint",
        "location_id": "bigint",
        "forecast_aqi": "int",
        "stamp": "string",
        "message": "string",
        "model_name": "string",
        "inserted": "bigint",
        "days_upserted": "bigint",
        "forecasts_stored": "bigint",
        "newest_date": "date",
    },
    Key(("run_at", "kind"), nullable=("ingest_seq", "location_id", "forecast_aqi")),
    time_column="run_at",
)
ALERT_CHANGES = Table(
    "alert_changes", ALERT_STATE.types, Key(("location_id", "last_seq"))
)
ALERTED_FORECASTS = Table(
    "alerted_forecasts",
    {"ingest_seq": "bigint", "run_at": "timestamp"},
    Key(("ingest_seq",)),
    time_column="run_at",
)
SETTLED_DAYS = Table(
    "settled_days",
    {name: DAILY.types[name] for name in (*DAY_METRICS, "readings")},
    DAY_KEY,
    time_column="date",
)
ACTUALS = Table(
    "actuals",
    {
        "location_id": "bigint",
        "date": "date",
        "actual_aqi": "int",
        "previous_aqi": "int",
    },
    DAY_KEY,
    time_column="date",
    updatable=True,
)
ACCURACY = Table(
    "accuracy",
    {
        "model_name": "string",
        "target_date": "date",
        "compared": "bigint",
        "error_sum": "bigint",
        "mae": "double",
    },
    Key(("target_date",), nullable=("model_name",)),
    updatable=True,
)

# Quarantine tables, which keep rejected records in full.

_RECORD_TYPES = {"source": "string", "record_index": "int", **INCOMING_READINGS.types}
_RECORD_KEY = Key(("source", "ingest_seq", "record_index"))

REJECTED_READINGS = Table(
    "rejected_readings",
    {**_RECORD_TYPES, "reject_reason": "string"},
    _RECORD_KEY,
    time_column="received_at",
)
LATE_READINGS = Table(
    "late_readings", _RECORD_TYPES, _RECORD_KEY, time_column="received_at"
)
UNSETTLED_READINGS = Table(
    "unsettled_readings",
    {**_RECORD_TYPES, "reason": "string"},
    _RECORD_KEY,
    time_column="received_at",
)
REJECTED_FORECASTS = Table(
    "rejected_forecasts",
    {**INCOMING_FORECASTS.types, "reject_reason": "string"},
    Key(("ingest_seq",)),
    time_column="run_at",
)
REJECTED_LOCATIONS = Table(
    "rejected_locations",
    {**NEW_LOCATIONS.types, "reject_reason": "string"},
    Key(("line_no",), nullable=("id", "name")),
)

STORE_TABLES = (
    *CORE_TABLES,
    OUTBOX,
    ALERT_LOG,
    ALERT_CHANGES,
    ALERTED_FORECASTS,
    SETTLED_DAYS,
    ACTUALS,
    ACCURACY,
    REJECTED_READINGS,
    LATE_READINGS,
    UNSETTLED_READINGS,
    REJECTED_FORECASTS,
    REJECTED_LOCATIONS,
)
