"""Streaming queries that upsert forecasts and track their accuracy.

Their state is kept in store tables, which batch jobs also read and write. Each takes an
``interval`` as described in :func:`~airledger.streaming.micro_batches.build_trigger_options`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.jobs import notify
from airledger.operators.accuracy import (
    compute_daily_maxima,
    find_increased_actuals,
    compute_accuracy_updates,
)
from airledger.operators.calendar import collect_day_ranges
from airledger.session import cached
from airledger.sources.store import Store
from airledger.sources.tables import ACCURACY, ACTUALS, FORECASTS
from airledger.streaming.micro_batches import apply_to_store


def upsert_forecasts(
    store: Store, incoming: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming forecasts, keeping the latest value and the original creation time."""
    return apply_to_store(
        store,
        "upsert_forecasts",
        incoming,
        partial(notify.upsert_forecasts, store),
        interval,
    )


def track_accuracy(
    store: Store, observations_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the ``accuracy`` table (each model's error per target date) as readings arrive.

    A day's actual is its maximum reading so far, regardless of arrival order. Forecasts are
    assumed to be final before the first reading for their target date arrives.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(compute_daily_maxima(batch_df)) as maxima_df:
            days = collect_day_ranges(maxima_df, "date")
            increased_actuals_df = store.write(
                ACTUALS, find_increased_actuals(maxima_df, store.read(ACTUALS, days))
            ).rows
        store.write(
            ACCURACY,
            compute_accuracy_updates(
                store.read(ACCURACY), store.read(FORECASTS, days), increased_actuals_df
            ),
        )

    readings_df = observations_df.select("location_id", "timestamp_utc", "aqi")
    return apply_to_store(store, "track_accuracy", readings_df, process_batch, interval)
