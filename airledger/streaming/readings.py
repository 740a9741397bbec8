"""Streaming queries that ingest readings, however late they arrive.

Rows redelivered within the retention period are deduplicated in Spark's state, before parsing or joining.
Duplicate keys, however, must be detected after an unbounded delay, which no watermark allows, so
they are checked against the observations table. Each job takes an ``interval`` as
described in :func:`~airledger.streaming.micro_batches.build_trigger_options`.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.aqi import ALERT_THRESHOLD
from airledger.jobs import notify
from airledger.jobs.ingest import load_readings
from airledger.jobs.rollup import load_readings_with_rollup
from airledger.models.forecaster import Forecaster
from airledger.operators.calendar import DayRange
from airledger.session import repartition_across_cores
from airledger.sources import feeds
from airledger.sources.store import Store
from airledger.streaming.micro_batches import (
    DEDUP_RETENTION,
    apply_to_store,
    use_rocksdb_state_store,
    deduplicate_stream,
)


def ingest_feed(
    store: Store,
    responses: DataFrame,
    interval: str | None = None,
    memory: timedelta = DEDUP_RETENTION,
) -> StreamingQuery:
    """Append new readings from the hourly feed, deduplicating repeated polls of the same hour."""

    def process_batch(batch_df: DataFrame) -> None:
        load_readings(store, feeds.parse_current_readings(batch_df))

    deduplicated_df = deduplicate_stream(responses, memory)
    with use_rocksdb_state_store(deduplicated_df.sparkSession):
        return apply_to_store(
            store,
            "ingest_feed",
            deduplicated_df,
            process_batch,
            interval,
            stateful=True,
        )


def ingest_readings(
    store: Store,
    incoming: DataFrame,
    interval: str | None = None,
    memory: timedelta = DEDUP_RETENTION,
) -> StreamingQuery:
    """Append new typed readings, however late, and leave the daily aggregates to the scheduled run."""

    def process_batch(batch_df: DataFrame) -> None:
        load_readings(store, feeds.normalize_typed_readings(batch_df))

    deduplicated_df = deduplicate_stream(incoming, memory)
    with use_rocksdb_state_store(deduplicated_df.sparkSession):
        return apply_to_store(
            store,
            "ingest_readings",
            deduplicated_df,
            process_batch,
            interval,
            stateful=True,
        )


def repair_continuously(
    store: Store,
    incoming: DataFrame,
    interval: str | None = None,
    memory: timedelta = DEDUP_RETENTION,
) -> StreamingQuery:
    """Ingest typed readings, however late, and recompute the affected daily aggregates, replacing estimates."""

    def process_batch(batch_df: DataFrame) -> None:
        load_readings_with_rollup(store, feeds.normalize_typed_readings(batch_df))

    deduplicated_df = deduplicate_stream(incoming, memory)
    with use_rocksdb_state_store(deduplicated_df.sparkSession):
        return apply_to_store(
            store,
            "repair_continuously",
            deduplicated_df,
            process_batch,
            interval,
            stateful=True,
        )


def run_continuously(
    store: Store,
    responses: DataFrame,
    interval: str | None = None,
    model: Forecaster | None = None,
    threshold: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Ingest, recompute the affected days, forecast and alert for each batch of responses.

    A batch's run time is its latest fetch time, so a retried batch writes the same rows. If
    ``model`` is not given, each batch uses the store's currently active model.
    """

    def process_batch(batch_df: DataFrame) -> None:
        (last_fetch,) = batch_df.agg(unix_seconds(F.max("fetched_at"))).first()
        if last_fetch is not None:
            run_at = datetime.fromtimestamp(last_fetch, timezone.utc)
            notify.log_start(
                store, notify.create_run_df(store, run_at), [DayRange.of(run_at)]
            )
            insert_stats, rollup_stats = load_readings_with_rollup(
                store, feeds.parse_current_readings(repartition_across_cores(batch_df))
            )
            notify.complete_forecast_run(
                store, run_at, model, threshold, insert_stats.count, rollup_stats.count
            )

    return apply_to_store(store, "run_continuously", responses, process_batch, interval)
