"""Alert state machine: a location is in alert while its latest forecast is at or above the threshold.

Only state changes emit events, so an ongoing alert is reported once. :func:`step` applies one forecast
per location, and :func:`compute_transitions` applies any number in order. Both return *transitions*:
the forecasts with ``was_in_alert``, ``in_alert``, ``event`` and ``alert_started_at`` added.

Two columns are derived from a location's earlier forecasts. ``previous`` is the preceding ``in_alert``,
or null for the first forecast. ``opening`` describes the forecast that started the latest breach streak:
its sequence number (``place``), its ``run_at``, and whether it is the location's first (``is_first``).

Forecasts can be heavily skewed by location, so no window spans all rows of a skewed location. Its rows
are split into ordered blocks that are scanned independently. A second scan over one summary row per
block computes each block's entry state, which is then joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lit,
    struct,
    when,
)

from airledger.functions import messages
from airledger.functions.aqi import ALERT_THRESHOLD, is_breach, lookup
from airledger.functions.times import utc_stamp
from airledger.operators.keys import keep_last_per_key, deduplicate_deliveries
from airledger.operators.locations import filter_known_locations
from airledger.operators.ordering import with_range_blocks
from airledger.session import checkpoint_df

ALERT = "alert"
ALL_CLEAR = "all_clear"

# Locations with more forecasts than this are skewed. There can only be a few, so their IDs are safe to broadcast.
SKEW_THRESHOLD_ROWS = 1_000_000

_BLOCK_KEY = ["location_id", "block"]


def filter_alert_inputs(
    incoming: DataFrame, locations: DataFrame, model_name: str
) -> DataFrame:
    """Return the forecasts used for alerting: non-null forecasts from ``model_name`` for known locations."""
    scored = incoming.filter(
        (col("model_name") == model_name) & col("forecast_aqi").isNotNull()
    )
    return filter_known_locations(scored.drop("model_name"), locations)


def get_deduplicated_alert_inputs(
    incoming: DataFrame, locations: DataFrame, model_name: str
) -> DataFrame:
    """Apply :func:`filter_alert_inputs` and deduplicate redelivered forecasts."""
    return deduplicate_deliveries(filter_alert_inputs(incoming, locations, model_name))


def transition_event(was_in_alert: Column, in_alert: Column) -> Column:
    """Return the event for a state transition, or null if the state is unchanged."""
    return when(in_alert & ~was_in_alert, ALERT).when(
        was_in_alert & ~in_alert, ALL_CLEAR
    )


def with_pending_flag(forecasts: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``is_pending``: whether a forecast arrived after the last one applied to its location's state."""
    # Spark only splits skewed partitions if both sides of the join are shuffled. The rebalance hint
    # forces a shuffle even when the state table is already partitioned by location.
    applied = state.select("location_id", "last_seq").dropna().hint("rebalance")
    is_pending = col("last_seq").isNull() | (col("ingest_seq") > col("last_seq"))
    return (
        forecasts.join(applied, "location_id", "left")
        .withColumn("is_pending", is_pending)
        .drop("last_seq")
    )


def step(
    forecasts: DataFrame, state: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute transitions for at most one forecast per location."""
    streaks = _with_stored_state(forecasts, state).withColumns(
        {
            "in_alert": is_breach(threshold=threshold),
            "previous": lit(None).cast("boolean"),
            "opening": struct("run_at", lit(True).alias("is_first")),
        }
    )
    return _streaks_to_transitions(streaks)


def compute_transitions(
    forecasts: DataFrame,
    state: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    order_col: str = "ingest_seq",
    blocks: int | None = None,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute transitions for any number of forecasts per location, ordered by the numeric ``order_col``.

    ``forecasts`` is evaluated once. Locations with more than ``busy_rows`` rows are scanned in ``blocks``.
    """
    return _streaks_to_transitions(
        _with_stored_state(
            _with_streak_columns(forecasts, threshold, order_col, blocks, busy_rows),
            state,
        )
    )


def compute_episodes(
    forecasts: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    blocks: int | None = None,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one row per streak of consecutive breaches, with the run time of the forecast that cleared it."""
    streaks = _with_streak_columns(
        forecasts, threshold, "ingest_seq", blocks, busy_rows
    )
    breaching_or_clearing = streaks.filter(col("in_alert") | col("previous"))
    return breaching_or_clearing.groupBy(
        col("opening.place").alias("first_seq"),
        "location_id",
        col("opening.run_at").alias("started_at"),
    ).agg(
        F.max(when(~col("in_alert"), col("run_at"))).alias("cleared_at"),
        count_if("in_alert").alias("forecast_count"),
        F.max("forecast_aqi").alias("peak_aqi"),
    )


def get_latest_transitions(
    transitions: DataFrame, order_col: str = "ingest_seq"
) -> DataFrame:
    """Return the latest transition for each location."""
    return keep_last_per_key(transitions, ["location_id"], order_col)


def to_alert_state(transitions: DataFrame) -> DataFrame:
    """Convert transitions to state table rows. Expects one transition per location."""
    return transitions.select(
        "location_id",
        "in_alert",
        "alert_started_at",
        col("forecast_aqi").alias("last_forecast_aqi"),
        "last_seq",
    )


def notifications(
    transitions: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return each event with its message ``subject`` and ``body``. Transitions must include location names."""

    def render_message(alert_template: str, all_clear_template: str) -> Column:
        return _render_templates(
            "event", {ALERT: alert_template, ALL_CLEAR: all_clear_template}, threshold
        )

    return transitions.filter(col("event").isNotNull()).withColumns(
        {
            "subject": render_message(
                messages.ALERT_SUBJECT, messages.ALL_CLEAR_SUBJECT
            ),
            "body": render_message(messages.ALERT_BODY, messages.ALL_CLEAR_BODY),
        }
    )


def summarize_runs(forecasts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Compute the forecast count, breach count and maximum forecast AQI per scoring run."""
    breach_count = count_if(is_breach(threshold=threshold))
    return forecasts.groupBy("run_at").agg(
        count("*").alias("forecast_count"),
        breach_count.alias("breaches"),
        (breach_count > 0).alias("any_breach"),
        F.max("forecast_aqi").alias("max_forecast_aqi"),
    )


def build_log_entries(
    transitions: DataFrame, forecasts: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Build one log entry per breach, event and run without breaches. Transitions must include location names."""
    kinds = array_compact(array(when(col("in_alert"), "breach"), "event"))
    runs_without_breach = summarize_runs(forecasts, threshold).filter(
        ~col("any_breach")
    )
    summaries = runs_without_breach.select(
        "run_at",
        lit("summary").alias("kind"),
        col("max_forecast_aqi").alias("forecast_aqi"),
    )
    entries = transitions.withColumn("kind", explode(kinds)).unionByName(
        summaries, allowMissingColumns=True
    )
    return entries.withColumns(
        {
            "stamp": utc_stamp("run_at"),
            "message": _render_templates("kind", messages.LOG_TEMPLATES, threshold),
        }
    )


def _render_templates(
    key_col: str, templates: dict[str, str], threshold: int
) -> Column:
    rendered = {
        key: messages.render_template(template, threshold=threshold)
        for key, template in templates.items()
    }
    return lookup(col(key_col), rendered)


def _with_streak_columns(
    forecasts: DataFrame,
    threshold: int,
    order_col: str,
    blocks: int | None,
    busy_rows: int,
) -> DataFrame:
    """Add ``in_alert``, ``previous`` and ``opening``."""
    if blocks == 1:
        return _scan(forecasts, ["location_id"], threshold, order_col)
    forecasts = checkpoint_df(forecasts)
    hot_keys = forecasts.groupBy("location_id").count().filter(col("count") > busy_rows)
    if hot_keys.isEmpty():
        return _scan(forecasts, ["location_id"], threshold, order_col)
    regular, skewed = (
        forecasts.join(broadcast(hot_keys), "location_id", how)
        for how in ("left_anti", "left_semi")
    )
    block_streaks = checkpoint_df(
        _scan(
            with_range_blocks(skewed, order_col, blocks),
            _BLOCK_KEY,
            threshold,
            order_col,
        )
    )
    return _scan(regular, ["location_id"], threshold, order_col).unionByName(
        _apply_block_entry_states(
            block_streaks, _compute_block_entry_states(block_streaks, order_col)
        )
    )


def _scan(
    forecasts: DataFrame, partition_cols: list[str], threshold: int, order_col: str
) -> DataFrame:
    """Add ``in_alert``, then compute ``previous`` and ``opening`` within each window partition."""
    in_alert = col("in_alert")
    previous = col("previous")
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    is_streak_start = in_alert & ~coalesce(previous, lit(False))
    streak_start = struct(
        col(order_col).alias("place"), "run_at", previous.isNull().alias("is_first")
    )
    return (
        forecasts.withColumn("in_alert", is_breach(threshold=threshold))
        .withColumn("previous", lag(in_alert).over(window))
        .withColumn(
            "opening",
            last(when(is_streak_start, streak_start), ignorenulls=True).over(window),
        )
    )


def _compute_block_entry_states(block_streaks: DataFrame, order_col: str) -> DataFrame:
    """Compute each block's ``entry_flag`` and ``entry_opening`` from the location's preceding blocks."""
    window = Window.partitionBy("location_id").orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_rows = keep_last_per_key(
        block_streaks.select(*_BLOCK_KEY, order_col, "in_alert", "opening"),
        _BLOCK_KEY,
        order_col,
    )
    entry_streak_start = last(_local_streak_start(), ignorenulls=True).over(
        preceding_window
    )
    flagged = last_rows.withColumn("entry_flag", lag("in_alert").over(window))
    return flagged.select(
        *_BLOCK_KEY, "entry_flag", entry_streak_start.alias("entry_opening")
    )


def _apply_block_entry_states(
    block_streaks: DataFrame, entry_states: DataFrame
) -> DataFrame:
    """Update ``previous`` and ``opening`` with the state carried over from preceding blocks."""
    updates = {
        "previous": coalesce("previous", "entry_flag"),
        "opening": coalesce(_local_streak_start(), "entry_opening"),
    }
    return (
        block_streaks.join(entry_states, _BLOCK_KEY)
        .withColumns(updates)
        .drop("block", "entry_flag", "entry_opening")
    )


def _local_streak_start() -> Column:
    """Return the streak start within a block, or null if the streak continues from the previous block."""
    on_first_row = col("opening.is_first")
    is_continued = on_first_row & coalesce("entry_flag", lit(False))
    return when(
        ~is_continued,
        col("opening").withField("is_first", on_first_row & col("entry_flag").isNull()),
    )


def _with_stored_state(df: DataFrame, state: DataFrame) -> DataFrame:
    stored_state = state.select(
        "location_id",
        col("in_alert").alias("stored_flag"),
        col("alert_started_at").alias("stored_start"),
        "last_seq",
    )
    return df.join(stored_state, "location_id", "left")


def _streaks_to_transitions(streaks: DataFrame) -> DataFrame:
    """Convert streaks to transitions, using the stored state as each location's initial state."""
    in_alert = col("in_alert")
    was_in_alert = coalesce("previous", "stored_flag", lit(False))
    started_at = coalesce(
        when(col("opening.is_first"), col("stored_start")), "opening.run_at"
    )
    transition_cols = {
        "was_in_alert": was_in_alert,
        "event": transition_event(was_in_alert, in_alert),
        "alert_started_at": when(in_alert, started_at),
    }
    return streaks.withColumns(transition_cols).drop(
        "previous", "opening", "stored_flag", "stored_start"
    )
