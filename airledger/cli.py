"""Command-line interface with one subcommand per job, so each job can be scheduled independently."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from airledger.functions.aqi import ALERT_THRESHOLD
from airledger.functions.times import as_utc
from airledger.jobs import (
    alert_state,
    backfill,
    hourly,
    ingest,
    notify,
    reports,
    rollup,
    serve,
    setup,
    sync,
    train,
)
from airledger.models.baseline import PERSISTENCE, STRATEGIES, BaselineModel
from airledger.models.regression import FOREST, ForestSettings
from airledger.operators.calendar import DayRange
from airledger.operators.coverage import pivot_presence_by_name
from airledger.operators.daily import LOOKBACK
from airledger.operators.dashboard import DAYS_BACK
from airledger.operators.gaps import MAX_GAP_DAYS
from airledger.session import build_session
from airledger.sources import feeds, tables
from airledger.sources.database import Database
from airledger.sources.store import Store
from airledger.streaming import alerts, open_days, settled
from airledger.streaming import forecasts as forecast_streams
from airledger.streaming import readings as reading_streams
from airledger.streaming.micro_batches import read_landing

Command = Callable[[Store, Namespace], None]

_PASSWORD_ENV_VAR = "AIRLEDGER_DB_PASSWORD"


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTIONS = {
    "input": {"required": True, "help": "files of landed input"},
    "format": {
        "default": "parquet",
        "choices": ("parquet", "json", "orc"),
        "help": "format of the input files",
    },
    "history": {
        "help": "landed responses of the history feed, to load along with the hourly feed"
    },
    "counties": {
        "required": True,
        "help": "files with each location's state and county code",
    },
    "source-folder": {
        "help": "folder of existing <table>.parquet data to start from, in place"
    },
    "run-at": {
        "type": datetime.fromisoformat,
        "help": "time of the run, UTC unless it has a zone (default: now)",
    },
    "resume": {
        "action": "store_true",
        "help": "skip the stages that were finished for the same --run-at",
    },
    "first-day": {
        "type": date.fromisoformat,
        "help": "first day of the calendar; needed wherever coverage is judged",
    },
    "last-day": {
        "type": date.fromisoformat,
        "help": "last day of the calendar (default: the day before the run)",
    },
    "pollutants": {"nargs": "*", "help": "keep only these pollutants (default: all)"},
    "threshold": {
        "type": int,
        "default": ALERT_THRESHOLD,
        "help": "AQI from which a forecast alerts",
    },
    "baseline": {
        "action": "store_true",
        "help": "forecast with the saved baseline, not the active model",
    },
    "model-name": {"default": FOREST, "help": "the model whose forecasts drive alerts"},
    "strategy": {"default": PERSISTENCE, "choices": STRATEGIES},
    "trees": {"type": int, "default": ForestSettings.trees},
    "max-depth": {"type": int, "default": ForestSettings.max_depth},
    "max-gap-days": {
        "type": int,
        "default": MAX_GAP_DAYS,
        "help": "longest gap to fill",
    },
    "days-ahead": {"type": int, "default": 3, "help": "how many days to forecast"},
    "days-back": {
        "type": int,
        "default": DAYS_BACK,
        "help": "length of the dashboard's period",
    },
    "location": {"help": "show only locations of this name (default: all)"},
    "name": {
        "required": True,
        "choices": sorted(reports.REPORTS),
        "help": "the report to publish",
    },
    "interval": {
        "help": "keep running, with a batch this often, such as '5 minutes' (default: stop when done)"
    },
    "horizon-hours": {
        "type": _hours,
        "default": LOOKBACK,
        "help": "how long after its time a reading may arrive",
    },
    "lead-hours": {
        "type": _hours,
        "default": settled.MAX_CLOCK_LEAD,
        "help": "how long before its time it may",
    },
    "model": {
        "required": True,
        "help": "folder of a fitted model that pyspark.ml has saved",
    },
    "as-name": {
        "required": True,
        "help": "the model name that its forecasts will carry",
    },
    "prediction-column": {
        "default": "prediction",
        "help": "the column in which the model predicts",
    },
    "url": {"required": True, "help": "JDBC address of the database, or sqlite:PATH"},
    "schema": {"help": "the database's schema that holds the tables"},
    "user": {
        "help": f"the database's user, whose password is taken from ${_PASSWORD_ENV_VAR}"
    },
    "connections": {
        "type": int,
        "default": Database.connections,
        "help": "most connections for one table",
    },
    "query": {
        "required": True,
        "help": "Spark SQL over the store's tables, each of which has a column 'day'",
    },
    "names": {"nargs": "+", "help": "location names to show, each as a column"},
}
_INPUT_OPTIONS = ("input", "format")
_STREAM_OPTIONS = (*_INPUT_OPTIONS, "interval")
_DATE_RANGE_OPTIONS = ("first-day", "last-day", "run-at")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


@_register_command("source-folder")
def init(store: Store, args: Namespace) -> None:
    """Create the store's tables if they do not exist."""
    setup.create_tables(store, args.source_folder)


@_register_command("input")
def import_store(store: Store, args: Namespace) -> None:
    """Import a directory of <table>.parquet data, partitioned by day, and report duplicate keys and orphan rows."""
    setup.import_store(store, args.input).filter(
        "repeated_keys > 0 OR orphan_rows > 0"
    ).show()


@_register_command("url", "schema", "user", "connections")
def sync_database(store: Store, args: Namespace) -> None:
    """Sync new observations and changes to the other tables from a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(_PASSWORD_ENV_VAR)}
    database = Database(
        args.url,
        args.schema,
        {k: v for k, v in credentials.items() if v},
        args.connections,
    )
    print(sync.sync_from_database(store, database), "readings added")


@_register_command(*_INPUT_OPTIONS)
def seed_locations(store: Store, args: Namespace) -> None:
    """Insert input locations that are not already in the store."""
    print(
        setup.seed_locations(store, _read(store, tables.NEW_LOCATIONS, args)).count,
        "locations added",
    )


@_register_command(*_INPUT_OPTIONS)
def migrate_legacy(store: Store, args: Namespace) -> None:
    """Migrate legacy daily rows that predate the estimate flag."""
    print(
        setup.migrate_legacy_days(store, _read(store, tables.DAILY_LEGACY, args)).count,
        "days added",
    )


@_register_command(*_INPUT_OPTIONS, "pollutants", "history")
def ingest_feed(store: Store, args: Namespace) -> None:
    """Ingest landed responses from the hourly feed."""
    responses = _read(store, tables.CURRENT_RESPONSES, args)
    if args.history:
        history = tables.HISTORY_RESPONSES.read(store.spark, args.history, args.format)
        write_stats = ingest.ingest_both_feeds(
            store, responses, history, args.pollutants
        )
    else:
        write_stats = ingest.ingest_current_feed(store, responses, args.pollutants)
    print(write_stats.count, "readings added")


@_register_command(*_INPUT_OPTIONS)
def screen_readings(store: Store, args: Namespace) -> None:
    """Validate typed readings and split them into accepted and rejected rows without loading them."""
    print(
        ingest.screen_readings(
            store, _read(store, tables.INCOMING_READINGS, args)
        ).count(),
        "readings accepted",
    )


@_register_command(*_INPUT_OPTIONS)
def load_readings(store: Store, args: Namespace) -> None:
    """Load typed readings of any age and recompute the affected days."""
    readings = feeds.normalize_typed_readings(
        _read(store, tables.INCOMING_READINGS, args)
    )
    print(rollup.load_and_repair(store, readings).count(), "days recomputed")


@_register_command()
def repair_late(store: Store, args: Namespace) -> None:
    """Load late-arriving readings quarantined by a streaming job."""
    print(rollup.repair_late_readings(store).count(), "days recomputed")


@_register_command("run-at")
def refresh_daily(store: Store, args: Namespace) -> None:
    """Aggregate the last two days of readings into the daily table."""
    print(
        rollup.refresh_recent_daily_rollup(store, _resolve_run_at(args)),
        "days upserted",
    )


@_register_command()
def rebuild_daily(store: Store, args: Namespace) -> None:
    """Recompute every day that has readings."""
    print(rollup.rebuild_daily_rollup(store).count, "days upserted")


@_register_command("counties", "format", *_DATE_RANGE_OPTIONS)
def list_requests(store: Store, args: Namespace) -> None:
    """Publish the history feed requests needed to backfill missing days."""
    counties = tables.COUNTIES.read(store.spark, args.counties, args.format)
    store.publish(
        "history_requests",
        backfill.history_requests(store, counties, _resolve_date_range(args)),
    ).show()


@_register_command(*_INPUT_OPTIONS, "counties", *_DATE_RANGE_OPTIONS)
def backfill_history(store: Store, args: Namespace) -> None:
    """Backfill missing days from landed history feed responses."""
    responses = _read(store, tables.HISTORY_RESPONSES, args)
    counties = tables.COUNTIES.read(store.spark, args.counties, args.format)
    print(
        backfill.backfill_history(
            store, responses, counties, _resolve_date_range(args)
        ).count(),
        "days recomputed",
    )


@_register_command("max-gap-days")
def interpolate(store: Store, args: Namespace) -> None:
    """Fill short gaps by linear interpolation and flag the new rows as estimates."""
    print(
        backfill.backfill_estimates(store, args.max_gap_days).count,
        "estimates inserted",
    )


@_register_command("max-gap-days")
def reprocess_history(store: Store, args: Namespace) -> None:
    """Recompute every day that has readings, and recompute or delete every estimate."""
    backfill.reprocess_history(store, args.max_gap_days).groupBy(
        "origin", "replaced"
    ).count().show()


@_register_command("strategy")
def train_baseline(store: Store, args: Namespace) -> None:
    """Fit and save a naive baseline model."""
    train.train_baseline(store, args.strategy)


@_register_command("trees", "max-depth")
def train_forest(store: Store, args: Namespace) -> None:
    """Train the random forest and make it the active model."""
    train.train_forest(
        store, ForestSettings(trees=args.trees, max_depth=args.max_depth)
    ).show()


@_register_command("trees", "max-depth")
def try_challenger(store: Store, args: Namespace) -> None:
    """Promote the least-squares challenger if it outperforms the baseline and the random forest."""
    train.try_challenger(
        store, ForestSettings(trees=args.trees, max_depth=args.max_depth)
    ).show()


@_register_command("model", "as-name", "prediction-column")
def deploy_model(store: Store, args: Namespace) -> None:
    """Deploy a custom model as the active model."""
    train.deploy_model(store, args.model, args.as_name, args.prediction_column)


@_register_command()
def roll_back_model(store: Store, args: Namespace) -> None:
    """Roll back to the previously active model."""
    train.roll_back_model(store)


@_register_command("run-at", "baseline", "threshold")
def forecast(store: Store, args: Namespace) -> None:
    """Forecast each location's next day, and raise or clear alerts."""
    transitions = notify.forecast_and_notify(
        store,
        _resolve_run_at(args),
        _load_baseline_if_requested(store, args),
        args.threshold,
    )
    print(transitions.count(), "locations forecast")


@_register_command(*_INPUT_OPTIONS, "model-name", "threshold")
def apply_forecasts(store: Store, args: Namespace) -> None:
    """Upsert externally scored forecasts and use them to raise or clear alerts."""
    incoming = _read(store, tables.INCOMING_FORECASTS, args)
    with store.transaction():
        notify.upsert_forecasts(store, incoming)
        notify.apply_scoring_runs(store, incoming, args.model_name, args.threshold)


@_register_command(
    *_INPUT_OPTIONS, "run-at", "baseline", "threshold", "pollutants", "resume"
)
def hourly_run(store: Store, args: Namespace) -> None:
    """Ingest, refresh the daily rollup, forecast and alert."""
    responses = _read(store, tables.CURRENT_RESPONSES, args)
    model = _load_baseline_if_requested(store, args)
    hourly.run_hourly(
        store,
        responses,
        _resolve_run_at(args),
        model,
        args.threshold,
        args.pollutants,
        args.resume,
    )


@_register_command(*_INPUT_OPTIONS, "threshold")
def catch_up(store: Store, args: Namespace) -> None:
    """Backfill the hourly runs missed during an outage."""
    queued = hourly.catch_up(
        store, _read(store, tables.CURRENT_RESPONSES, args), args.threshold
    )
    print(queued.count(), "notifications queued")


@_register_command()
def latest_forecasts(store: Store, args: Namespace) -> None:
    """Publish each location's latest forecasts as JSON Lines."""
    serve.publish_latest_forecasts(store)
    print(store.output_path(serve.LATEST_FORECASTS))


@_register_command("days-ahead")
def outlook(store: Store, args: Namespace) -> None:
    """Publish the active model's forecasts for the next few days."""
    serve.publish_outlook(store, args.days_ahead).show()


@_register_command("days-back", "location")
def dashboard(store: Store, args: Namespace) -> None:
    """Publish the dashboard datasets."""
    serve.refresh_dashboard(store, args.days_back, args.location).show()


@_register_command("name", *_DATE_RANGE_OPTIONS)
def report(store: Store, args: Namespace) -> None:
    """Publish a report on the stored data or forecasts."""
    date_range = _resolve_date_range(args) if args.first_day else None
    reports.publish_report(
        store, args.name, date_range, _resolve_run_at(args).date()
    ).show()


@_register_command("names", *_DATE_RANGE_OPTIONS)
def presence(store: Store, args: Namespace) -> None:
    """Publish daily data availability by location name, or show it for the selected names."""
    date_range = _resolve_date_range(args)
    if args.names:
        locations = store.read(tables.LOCATIONS)
        daily = store.read(tables.DAILY, [date_range])
        pivot_presence_by_name(locations, daily, date_range, args.names).orderBy(
            1
        ).show(len(date_range))
    else:
        reports.publish_presence(store, date_range).show()


@_register_command("query")
def sql(store: Store, args: Namespace) -> None:
    """Query the store's tables with Spark SQL and show the result. Filter on 'day' to prune partitions."""
    for table in tables.STORE_TABLES:
        if table.name in args.query.lower():
            store.by_day(table).createOrReplaceTempView(table.name)
    store.spark.sql(args.query).show(truncate=False)


@_register_command()
def outputs(store: Store, args: Namespace) -> None:
    """List the saved models and published reports with their paths."""
    for name in store.outputs():
        print(name, store.output_path(name))


@_register_command()
def lay_out(store: Store, args: Namespace) -> None:
    """Partition every table into one directory per day, copying external tables into the store."""
    setup.partition_tables_by_day(store)


@_register_command(*_STREAM_OPTIONS)
def stream_feed(store: Store, args: Namespace) -> None:
    """Ingest hourly feed responses as they arrive."""
    responses = _read_input_stream(store, tables.CURRENT_RESPONSES, args)
    reading_streams.ingest_feed(store, responses, args.interval).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def stream_readings(store: Store, args: Namespace) -> None:
    """Ingest typed readings as they arrive."""
    incoming = _read_input_stream(store, tables.INCOMING_READINGS, args)
    reading_streams.ingest_readings(store, incoming, args.interval).awaitTermination()


@_register_command(*_STREAM_OPTIONS, "baseline", "threshold")
def stream_run(store: Store, args: Namespace) -> None:
    """Ingest, roll up, forecast and alert as responses arrive."""
    responses = _read_input_stream(store, tables.CURRENT_RESPONSES, args)
    model = _load_baseline_if_requested(store, args)
    reading_streams.run_continuously(
        store, responses, args.interval, model, args.threshold
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS, "horizon-hours")
def stream_daily(store: Store, args: Namespace) -> None:
    """Update the daily rollup from a stream of typed readings, quarantining those that arrive too late."""
    incoming = _read_input_stream(store, tables.INCOMING_READINGS, args)
    open_days.keep_days_current(
        store, incoming, args.interval, args.horizon_hours
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def stream_repair(store: Store, args: Namespace) -> None:
    """Update the daily rollup from a stream of typed readings, with no lateness limit."""
    incoming = _read_input_stream(store, tables.INCOMING_READINGS, args)
    reading_streams.repair_continuously(
        store, incoming, args.interval
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS, "horizon-hours", "lead-hours")
def stream_settled(store: Store, args: Namespace) -> None:
    """Write each day's final metrics once its allowed lateness has passed, quarantining out-of-window readings."""
    incoming = _read_input_stream(store, tables.INCOMING_READINGS, args)
    settled.settle_days(
        store, incoming, args.interval, args.horizon_hours, args.lead_hours
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def stream_forecasts(store: Store, args: Namespace) -> None:
    """Upsert forecasts as scoring runs arrive."""
    incoming = _read_input_stream(store, tables.INCOMING_FORECASTS, args)
    forecast_streams.upsert_forecasts(store, incoming, args.interval).awaitTermination()


@_register_command(*_STREAM_OPTIONS, "model-name", "threshold")
def stream_alerts(store: Store, args: Namespace) -> None:
    """Raise and clear alerts as scoring runs arrive."""
    incoming = _read_input_stream(store, tables.INCOMING_FORECASTS, args)
    alerts.start_alert_stream(
        store, incoming, args.interval, args.model_name, args.threshold
    ).awaitTermination()


@_register_command()
def settle_alerts(store: Store, args: Namespace) -> None:
    """Apply the alert stream's state changes to the alert state table."""
    print(
        alert_state.settle_alert_state(store).filter("in_alert").count(),
        "locations in alert",
    )


@_register_command(*_STREAM_OPTIONS)
def stream_accuracy(store: Store, args: Namespace) -> None:
    """Update each model's error metrics as observation files arrive."""
    observations = _read_input_stream(store, tables.OBSERVATIONS, args)
    forecast_streams.track_accuracy(
        store, observations, args.interval
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands and their options."""
    parser = argparse.ArgumentParser(
        prog="airledger", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            "--store", required=True, help="root folder of the store"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    store = Store(build_session(f"airledger {args.run.__name__}"), args.store)
    if args.run not in (
        init,
        import_store,
        sync_database,
        seed_locations,
    ) and not store.has(tables.LOCATIONS):
        raise SystemExit(
            f"there is no store at {args.store}; create one with init, import-store or seed-locations"
        )
    writes_before = store.writes
    args.run(store, args)
    if store.writes > writes_before:
        setup.compact_day_partitions(store)


def _read(store: Store, table: tables.Table, args: Namespace) -> DataFrame:
    return table.read(store.spark, args.input, args.format)


def _read_input_stream(store: Store, table: tables.Table, args: Namespace) -> DataFrame:
    return read_landing(store.spark, table, args.input, args.format)


def _resolve_run_at(args: Namespace) -> datetime:
    return as_utc(args.run_at or datetime.now(timezone.utc))


def _resolve_date_range(args: Namespace) -> DayRange:
    if args.first_day is None:
        raise SystemExit("give --first-day, the first day that the store should cover")
    return DayRange(
        args.first_day,
        args.last_day or _resolve_run_at(args).date() - timedelta(days=1),
    )


def _load_baseline_if_requested(store: Store, args: Namespace) -> BaselineModel | None:
    return train.load_baseline(store) if args.baseline else None
