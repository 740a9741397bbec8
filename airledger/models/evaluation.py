"""Holdout evaluation and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    inline_outer,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from airledger.functions.aqi import ALERT_THRESHOLD, is_breach
from airledger.functions.numbers import mae, rmse
from airledger.functions.times import month_start
from airledger.models.baseline import MEAN, PERSISTENCE
from airledger.models.pipelines import FeatureModel
from airledger.models.regression import ForestSettings, fit_forest
from airledger.models.splits import TrainTestSplit
from airledger.operators.daily import real_rows
from airledger.session import run_concurrently, materialize_to_parquet


def evaluate_holdout(split: TrainTestSplit, **models: FeatureModel) -> DataFrame:
    """Return one row of mean absolute errors on the test set, with a ``mae_<label>`` column per model.

    Two baselines are always scored: ``mae_persistence`` uses the example's own maximum as the
    prediction, and ``mae_lag1`` uses the previous maximum.
    """
    predictions_df = split.test
    for label, model in models.items():
        predictions_df = model.predict(predictions_df, label)
    return predictions_df.agg(
        F.min("date").alias("first_test_date"),
        lit(split.n_train).cast("long").alias("n_train"),
        count("*").alias("n_test"),
        mae("lag1", "target").alias("mae_lag1"),
        mae("max_aqi", "target").alias("mae_persistence"),
        *(mae(label, "target").alias(f"mae_{label}") for label in models),
    )


def fit_and_evaluate_forest(
    split: TrainTestSplit, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest and score it with :func:`evaluate_holdout`. Return no rows if the training set is empty."""
    return evaluate_holdout(split, forest=fit_forest(split.train, settings)).filter(
        col("n_train") > 0
    )


def walk_forward(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each month with a forest fitted to the examples whose target was known before that month."""
    examples = materialize_to_parquet(examples, "examples")
    example_month, known_month = (
        unix_date(month_start(date_col)) for date_col in ("date", "known_on")
    )
    monthly_counts = (
        examples.groupBy(example_month.alias("dated"), known_month.alias("known"))
        .count()
        .collect()
    )

    def evaluate_month(month: int) -> DataFrame:
        flags = {"in_train": known_month < month, "in_test": example_month == month}
        split = TrainTestSplit(
            examples.withColumns(flags),
            sum(row["count"] for row in monthly_counts if row["known"] < month),
        )
        return fit_and_evaluate_forest(split, settings).withColumn(
            "month_start", date_from_unix_date(lit(month))
        )

    # For empty input, evaluate a placeholder month so the empty result still has the right schema.
    test_months = sorted({row["dated"] for row in monthly_counts}) or [0]
    scores = run_concurrently(
        examples.sparkSession, [partial(evaluate_month, month) for month in test_months]
    )
    return reduce(DataFrame.unionByName, scores)


def learning_curve(
    examples: DataFrame,
    train_days: Sequence[int] = (1, 7, 28),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """For each N in ``train_days``, fit a forest to the first N dates and report its training and test errors.

    The training baseline is the mean training target; the test baseline, on all later examples, is
    ``lag1``. Values of N that leave no test examples are omitted.
    """
    examples, day = materialize_to_parquet(examples, "examples"), unix_date("date")
    daily_totals = sorted(
        examples.groupBy(day).agg(count("*"), F.sum("target")).collect()
    )

    def evaluate_train_size(days: int) -> DataFrame:
        dates, counts, target_sums = (
            zip(*daily_totals[:days])
            if days < len(daily_totals)
            else ([None], [1], [0])
        )
        is_train = day <= lit(dates[-1])
        predictions_df = fit_forest(examples.filter(is_train), settings).predict(
            examples
        )
        train_target, test_target = (
            when(condition, col("target")) for condition in (is_train, ~is_train)
        )
        return predictions_df.agg(
            lit(days).alias("train_days"),
            F.max(when(is_train, col("date"))).alias("last_train_date"),
            count(train_target).alias("n_train"),
            count(test_target).alias("n_test"),
            avg(F.abs(train_target - sum(target_sums) / sum(counts))).alias(
                "train_mae_constant"
            ),
            avg(F.abs(train_target - col("prediction"))).alias("train_mae_forest"),
            avg(F.abs(test_target - col("lag1"))).alias("mae_lag1"),
            avg(F.abs(test_target - col("prediction"))).alias("mae_forest"),
        )

    scores = reduce(
        DataFrame.union,
        run_concurrently(
            examples.sparkSession,
            [partial(evaluate_train_size, days) for days in train_days],
        ),
    )
    return scores.filter("n_test > 0").withColumn(
        "beats_baseline", col("mae_forest") < col("mae_lag1")
    )


def backtest_baselines(daily: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per location and baseline over all pairs of consecutive measured days.

    The mean model uses an expanding window ending at the forecast origin to avoid data leakage.
    """
    location_window = Window.partitionBy("location_id").orderBy("date")
    predictions_df = _select_measured_days(daily).withColumns(
        {
            PERSISTENCE: col("max_aqi").cast("double"),
            MEAN: avg("max_aqi").over(location_window),
            "actual": lead("max_aqi").over(location_window),
            "days_to_next": datediff(lead("date").over(location_window), "date"),
        }
    )
    scores = [
        struct(
            lit(model).alias("model_name"),
            count("*").alias("scored_days"),
            mae(model, "actual").alias("mae"),
            rmse(model, "actual").alias("rmse"),
        )
        for model in (PERSISTENCE, MEAN)
    ]
    by_location = predictions_df.filter(col("days_to_next") == 1).groupBy("location_id")
    return by_location.agg(array(*scores).alias("scores")).select(
        "location_id", inline_outer("scores")
    )


def backtest_alerts(daily: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Summarize, per location, the alerts and all-clears that persistence forecasts would have triggered."""
    location_window = Window.partitionBy("location_id").orderBy("date")
    breach = col("breach")
    was_breach = col("was_breach")
    row_num = col("place")
    last_non_breach_row_num = F.max(when(~breach, row_num).otherwise(0)).over(
        location_window
    )
    streaks_df = (
        _select_measured_days(daily)
        .withColumn("breach", is_breach("max_aqi", threshold))
        .withColumns(
            {
                "was_breach": lag(breach, 1, False).over(location_window),
                "place": row_number().over(location_window),
            }
        )
        .withColumn("streak", row_num - last_non_breach_row_num)
    )
    return streaks_df.groupBy("location_id").agg(
        count("*").alias("forecast_count"),
        count_if(breach).alias("breaches"),
        count_if(breach & ~was_breach).alias("alerts"),
        count_if(was_breach & ~breach).alias("all_clears"),
        F.max("streak").cast("long").alias("longest_alert"),
        max_by(breach, row_num).alias("in_alert"),
    )


def _select_measured_days(daily: DataFrame) -> DataFrame:
    return (
        real_rows(daily)
        .select("location_id", "date", "max_aqi")
        .dropna(subset=["max_aqi"])
    )
