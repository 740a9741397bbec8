"""Accuracy metrics that compare stored forecasts with actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from airledger.functions.aqi import ALERT_THRESHOLD, is_breach
from airledger.functions.numbers import prediction_error, mae, rmse
from airledger.functions.times import month_start
from airledger.operators.daily import real_rows, aggregate_daily
from airledger.operators.keys import DAY_KEY, join_on_key, semi_join


def with_actuals(
    forecasts: DataFrame, daily: DataFrame, real_only: bool = False
) -> DataFrame:
    """Join forecasts to their target date's ``actual_aqi`` and ``is_interpolated``, dropping unmatched forecasts.

    With ``real_only``, only observed days with a non-null maximum count as actuals.
    """
    if real_only:
        daily = real_rows(daily).dropna(subset=["max_aqi"])
    actuals = daily.select(
        "location_id",
        col("date").alias("target_date"),
        col("max_aqi").alias("actual_aqi"),
        "is_interpolated",
    )
    return forecasts.join(actuals, ["location_id", "target_date"])


def mean_absolute_error(pairs: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``mae`` and the number of forecasts ``compared`` with an actual, overall or per group."""
    return pairs.groupBy(*group_cols).agg(
        count("actual_aqi").alias("compared"),
        mae("forecast_aqi", "actual_aqi").alias("mae"),
    )


def error_by_model(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and bias against observed days, per model and month."""
    pairs = with_actuals(forecasts, daily, real_only=True)
    return pairs.groupBy(
        "model_name", month_start("target_date").alias("month_start")
    ).agg(
        count("*").alias("compared"),
        mae("forecast_aqi", "actual_aqi").alias("mae"),
        rmse("forecast_aqi", "actual_aqi").alias("rmse"),
        avg(prediction_error("forecast_aqi", "actual_aqi")).alias("bias"),
    )


def alert_skill(
    forecasts: DataFrame, daily: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall for predicted versus observed breaches."""
    predicted = is_breach("forecast_aqi", threshold)
    observed = is_breach("actual_aqi", threshold)
    confusion_counts = (
        with_actuals(forecasts, daily, real_only=True)
        .groupBy("model_name")
        .agg(
            count_if(predicted & observed).alias("hits"),
            count_if(predicted & ~observed).alias("false_alarms"),
            count_if(~predicted & observed).alias("misses"),
            count_if(~predicted & ~observed).alias("quiet"),
        )
    )
    return confusion_counts.withColumns(
        {
            "hit_precision": try_divide("hits", col("hits") + col("false_alarms")),
            "hit_recall": try_divide("hits", col("hits") + col("misses")),
        }
    )


def compute_daily_maxima(readings: DataFrame) -> DataFrame:
    """Return the maximum reading per location and day as ``actual_aqi``."""
    return aggregate_daily(readings).select(
        *DAY_KEY, col("max_aqi").alias("actual_aqi")
    )


def find_increased_actuals(maxima: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return the daily ``maxima`` that are new or exceed ``actuals``, with the old value as ``previous_aqi``."""
    previous = semi_join(actuals, maxima, DAY_KEY).select(
        *DAY_KEY, col("actual_aqi").alias("previous_aqi")
    )
    is_new_or_higher = col("previous_aqi").isNull() | (
        col("actual_aqi") > col("previous_aqi")
    )
    return join_on_key(maxima, previous, DAY_KEY, "left").filter(is_new_or_higher)


def compute_accuracy_updates(
    accuracy: DataFrame, forecasts: DataFrame, increased_actuals: DataFrame
) -> DataFrame:
    """Return updated running ``accuracy`` rows for each model and date affected by ``increased_actuals``.

    When an actual increases, the forecast's new error replaces its old one in an integer sum. The
    update is incremental, so cost scales with the change and no rounding error accumulates.
    """

    def abs_error(actual_col: str) -> Column:
        return F.abs(col("forecast_aqi").cast("long") - col(actual_col))

    pairs = forecasts.join(
        increased_actuals.withColumnRenamed("date", "target_date"),
        ["location_id", "target_date"],
    )
    deltas = pairs.select(
        "model_name",
        "target_date",
        col("previous_aqi").isNull().cast("long").alias("compared"),
        (abs_error("actual_aqi") - coalesce(abs_error("previous_aqi"), lit(0))).alias(
            "error_sum"
        ),
        lit(True).alias("is_change"),
    )
    grouped = deltas.unionByName(accuracy, allowMissingColumns=True).groupBy(
        "model_name", "target_date"
    )
    totals = grouped.agg(
        F.sum("compared").alias("compared"),
        F.sum("error_sum").alias("error_sum"),
        bool_or("is_change").alias("is_change"),
    )
    return (
        totals.filter("is_change")
        .drop("is_change")
        .withColumn("mae", col("error_sum") / col("compared"))
    )
