"""Alert log entries for scheduled runs, used to distinguish an empty or failed run from one that never started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from airledger.functions import messages
from airledger.functions.aqi import lookup
from airledger.functions.times import utc_date, utc_stamp
from airledger.operators.alerts import ALERT, ALL_CLEAR
from airledger.operators.daily import STALE_AFTER_HOURS, age_hours

_TERMINAL_KINDS = ("completed", "no_daily_rows")
_COUNT_COLUMNS = ["inserted", "days_upserted", "forecasts_stored"]


def build_start_entries(runs: DataFrame) -> DataFrame:
    """Build a 'started' entry for each ``run_at``."""
    return _with_log_message(
        runs.select("run_at", lit("started").alias("kind")),
        {"started": messages.RUN_START_MESSAGE},
    )


def build_completion_entries(
    runs: DataFrame, latest_days: DataFrame, forecasts: DataFrame, model_name: str
) -> DataFrame:
    """Build a 'completed' or 'no_daily_rows' entry for each run, plus a 'stale' entry if its data was too old.

    ``runs`` has one row per ``run_at``, with the ``inserted`` and ``days_upserted`` counts. ``latest_days``
    (the latest non-interpolated days seen by each run) and ``forecasts`` also have a ``run_at`` column.
    """
    metrics = runs.unionByName(
        latest_days.select("run_at", "date"), allowMissingColumns=True
    )
    metrics = metrics.unionByName(
        forecasts.select("run_at", lit(1).alias("forecasts_stored")),
        allowMissingColumns=True,
    )
    count_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    per_run = metrics.groupBy("run_at").agg(
        F.max("date").alias("newest_date"), *count_exprs
    )
    per_run = per_run.withColumns(
        {"model_name": lit(model_name), "age_hours": age_hours(utc_date("run_at"))}
    )

    outcome = when(col("newest_date").isNull(), "no_daily_rows").otherwise("completed")
    kinds = array_compact(
        array(outcome, when(col("age_hours") > STALE_AFTER_HOURS, "stale"))
    )
    return _with_log_message(
        per_run.withColumn("kind", explode(kinds)), messages.RUN_END_TEMPLATES
    )


def drop_finished_run_entries(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Drop entries for runs that ``log`` already records as finished, except alert state transitions."""
    finished_runs = log.filter(col("kind").isin(*_TERMINAL_KINDS)).select(
        col("run_at").alias("closed_at")
    )
    is_replay = (col("run_at") == col("closed_at")) & ~col("kind").isin(
        ALERT, ALL_CLEAR
    )
    return entries.join(finished_runs, is_replay, "left_anti")


def build_run_history(log: DataFrame) -> DataFrame:
    """Return one row per started run. Its ``outcome`` is 'unfinished' if it has no terminal log entry."""
    kind = col("kind")
    details = struct("model_name", "kind", "newest_date", *_COUNT_COLUMNS)
    runs = (
        log.filter(col("ingest_seq").isNull())
        .groupBy("run_at")
        .agg(
            bool_or(kind == "started").alias("has_started"),
            bool_or(kind == "stale").alias("was_warned"),
            count_distinct(when(kind == "breach", col("location_id"))).alias(
                "breaches"
            ),
            F.max(when(kind.isin(*_TERMINAL_KINDS), details)).alias("closing"),
        )
    )
    history = runs.filter("has_started").select(
        "run_at",
        "closing.model_name",
        coalesce("closing.kind", lit("unfinished")).alias("outcome"),
        "closing.inserted",
        "closing.days_upserted",
        "closing.newest_date",
        when(col("closing.newest_date").isNotNull(), col("was_warned")).alias(
            "is_stale"
        ),
        "closing.forecasts_stored",
        "breaches",
    )
    return history.fillna(0, _COUNT_COLUMNS)


def _with_log_message(entries: DataFrame, templates: dict[str, str]) -> DataFrame:
    message = lookup(
        col("kind"),
        {
            kind: messages.render_template(template)
            for kind, template in templates.items()
        },
    )
    return entries.withColumns({"stamp": utc_stamp("run_at"), "message": message})
