"""Raise and clear alerts from a stream of forecasts, with per-location state in Spark's state store.

A batch loads, updates and saves state only for its own locations, so cost scales with batch size rather
than network size. Timestamps are passed to Python as microseconds to avoid time zone conversion.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airledger.functions.aqi import ALERT_THRESHOLD
from airledger.jobs.alert_state import current_epoch, settle_alert_state
from airledger.jobs.notify import build_delivery_records
from airledger.models.regression import FOREST
from airledger.operators import alerts
from airledger.operators.locations import with_location_name
from airledger.sources.store import Store
from airledger.sources.tables import ALERT_CHANGES, ALERT_STATE, LOCATIONS, OUTBOX
from airledger.streaming.micro_batches import (
    apply_to_store,
    make_snapshot_check,
    has_checkpoint,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERY_NAME = "keyed_alerts"

# Represents null in int64 data, which pandas would otherwise convert to floats.
_NULL_SENTINEL = -(2**63)

_STATE_SCHEMA = "epoch bigint, in_alert boolean, started bigint, last_seq bigint"
_FLAG_COLUMNS = ["is_pending", "was_in_alert", "in_alert", "is_last"]
_TRANSITION_COLUMNS = pd.Index(
    [
        "location_id",
        "ingest_seq",
        "run",
        "target",
        "forecast_aqi",
        "started",
        *_FLAG_COLUMNS,
    ]
)


def start_alert_stream(
    store: Store,
    incoming: DataFrame,
    interval: str | None = None,
    model_name: str = FOREST,
    threshold: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Queue an alert or all-clear for each state transition caused by one model's forecasts.

    The events, and the handling of duplicate and out-of-order forecasts, match
    :func:`~airledger.jobs.notify.apply_scoring_runs`. State updates are written to ``alert_changes``; see
    :mod:`airledger.jobs.alert_state`. If another job changes the alert state or the locations while
    the query runs, the query fails before writing its next batch and must be restarted.
    """
    store.refresh()
    epoch = current_epoch(store)
    locations_df = store.read(LOCATIONS)
    check_snapshot = make_snapshot_check(
        lambda: (current_epoch(store), store.layout(LOCATIONS))
    )
    forecasts_df = alerts.filter_alert_inputs(incoming, locations_df, model_name)
    transitions_df = compute_stateful_transitions(
        forecasts_df, _load_initial_state(store), epoch, threshold
    )

    def process_batch(batch_df: DataFrame) -> None:
        check_snapshot()
        pending_df = batch_df.where("is_pending")
        store.write_all(
            {
                OUTBOX: alerts.notifications(
                    with_location_name(pending_df, locations_df), threshold
                ),
                ALERT_CHANGES: alerts.to_alert_state(
                    pending_df.where("is_last").withColumn(
                        "last_seq", col("ingest_seq")
                    )
                ),
                **build_delivery_records(store, batch_df, model_name),
            }
        )

    return apply_to_store(
        store, _QUERY_NAME, transitions_df, process_batch, interval, stateful=True
    )


def compute_stateful_transitions(
    forecasts_df: DataFrame,
    initial_state_df: DataFrame,
    epoch: int = 0,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return a stream of deduplicated forecasts, with a state transition for each one marked ``is_pending``.

    A location starts from its row in ``initial_state_df``, unless Spark has state for it from the same ``epoch``.
    State never expires. ``is_last`` marks a location's final forecast in a batch.

    A single task processes all of a location's forecasts in a batch, at under 100 bytes each. For a backlog
    with tens of millions for one location, use the batch job, which scans them in blocks.
    """
    # Spark converts each column separately for every group, so pack the values into one array column.
    forecast_columns = (
        "ingest_seq",
        unix_micros("run_at"),
        unix_date("target_date"),
        "forecast_aqi",
    )
    state_columns = (
        coalesce(col("in_alert").cast("int"), lit(0)),
        unix_micros("alert_started_at"),
        "last_seq",
    )
    packed_column = array(
        *(
            coalesce(column, lit(_NULL_SENTINEL))
            for column in (*forecast_columns, *state_columns)
        )
    ).alias("numbers")
    by_location = (
        forecasts_df.join(initial_state_df, "location_id", "left")
        .select("location_id", packed_column)
        .groupBy("location_id")
    )
    transitions_df = by_location.applyInPandasWithState(
        partial(_update_location_state, epoch=epoch, threshold=threshold),
        ", ".join(f"{name} bigint" for name in _TRANSITION_COLUMNS),
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    nullable_columns = ("ingest_seq", "run", "target", "started")
    transitions_df = transitions_df.withColumns(
        {name: nullif(col(name), lit(_NULL_SENTINEL)) for name in nullable_columns}
    ).select(
        "location_id",
        "ingest_seq",
        timestamp_micros("run").alias("run_at"),
        date_from_unix_date(col("target").cast("int")).alias("target_date"),
        col("forecast_aqi").cast("int"),
        timestamp_micros("started").alias("alert_started_at"),
        *(col(name).cast("boolean") for name in _FLAG_COLUMNS),
    )
    return transitions_df.withColumn(
        "event", alerts.transition_event(col("was_in_alert"), col("in_alert"))
    )


def _load_initial_state(store: Store) -> DataFrame:
    """Read the stored alert state. Without a checkpoint Spark has no state, so earlier changes are merged in first."""
    return (
        store.read(ALERT_STATE)
        if has_checkpoint(store, _QUERY_NAME)
        else settle_alert_state(store)
    )


def _update_location_state(
    key: tuple[int],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    epoch: int,
    threshold: int,
) -> Iterator[pd.DataFrame]:
    """Deduplicate one location's forecasts and apply them to its state in arrival order."""
    rows = np.concatenate([np.stack(chunk["numbers"].to_numpy()) for chunk in chunks])
    rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
    seq, run_at, target_date, aqi = rows[:, :4].T
    initial_in_alert, initial_started_at, last_seq = (
        state.get[1:]
        if state.exists and state.get[0] == epoch
        else rows[0, 4:].tolist()
    )

    # Forecasts at or before last_seq sort first and leave the state unchanged.
    is_pending = seq > last_seq
    in_alert = np.where(is_pending, aqi >= threshold, bool(initial_in_alert))
    was_in_alert = np.append(bool(initial_in_alert), in_alert[:-1])
    is_first_pending = is_pending & ~np.append(False, is_pending[:-1])
    is_segment_start = is_first_pending | ~was_in_alert
    candidate_starts = np.where(
        is_first_pending & (initial_started_at != _NULL_SENTINEL),
        initial_started_at,
        run_at,
    )
    started_at = np.where(
        in_alert,
        candidate_starts[np.maximum.accumulate(is_segment_start * np.arange(len(seq)))],
        _NULL_SENTINEL,
    )
    if is_pending[-1]:
        state.update((epoch, bool(in_alert[-1]), int(started_at[-1]), int(seq[-1])))
    flags = is_pending, was_in_alert, in_alert, seq == seq[-1]
    transitions = np.column_stack(
        [np.full_like(seq, key[0]), seq, run_at, target_date, aqi, started_at, *flags]
    )
    yield pd.DataFrame(transitions, columns=_TRANSITION_COLUMNS)
