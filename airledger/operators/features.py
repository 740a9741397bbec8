"""Lag and rolling features over each location's real daily max AQI.

Offsets count real rows rather than calendar days, so they skip gaps and estimates. Training,
scoring and multi-day forecasts all get their features from :func:`build_feature_columns`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lead, row_number, when

from airledger.operators.daily import real_rows
from airledger.operators.keys import DAY_KEY

LAGS = (1, 2, 3)
ROLLING_SPANS = (3, 7)
FEATURES = (*(f"lag{lag}" for lag in LAGS), *(f"roll{span}" for span in ROLLING_SPANS))

# Number of rows needed to compute all features, including the current row.
HISTORY_ROWS = max(max(LAGS) + 1, *ROLLING_SPANS)


def build_feature_columns(history: Sequence[Column]) -> dict[str, Column]:
    """Build features from ``history``, ordered latest first. A feature with any null input is null."""
    values = [value.cast("double") for value in history]
    lags = [values[lag] for lag in LAGS]
    rolling_means = [sum(values[1:span], values[0]) / span for span in ROLLING_SPANS]
    return dict(zip(FEATURES, lags + rolling_means))


def build_training_examples(daily: DataFrame) -> DataFrame:
    """Return the real rows that have all features and a ``target``, the next real row's max AQI.

    ``known_on`` is that next row's date, the earliest the example is available for training.
    """
    window = Window.partitionBy("location_id").orderBy("date")
    history = [F.lag("max_aqi", lag).over(window) for lag in range(HISTORY_ROWS)]
    examples = (
        real_rows(daily)
        .select(*DAY_KEY, "max_aqi")
        .withColumns(
            {
                **build_feature_columns(history),
                "target": lead("max_aqi").over(window).cast("double"),
                "known_on": lead("date").over(window),
            }
        )
    )
    return examples.dropna(subset=[*FEATURES, "target"])


def with_recency_rank(daily: DataFrame, num_rows: int) -> DataFrame:
    """Return each location's latest ``num_rows`` real rows with a ``recency`` rank (1 is the latest)."""
    recency = row_number().over(Window.partitionBy("location_id").orderBy(desc("date")))
    return (
        real_rows(daily)
        .withColumn("recency", recency)
        .filter(col("recency") <= num_rows)
    )


def get_recent_rows(daily: DataFrame, num_rows: int) -> DataFrame:
    """Select the key columns, ``max_aqi`` and ``recency`` from :func:`with_recency_rank`."""
    return with_recency_rank(daily, num_rows).select(*DAY_KEY, "max_aqi", "recency")


def get_latest_history(daily: DataFrame) -> DataFrame:
    """Return each location's latest real ``date`` and a ``history`` array of max AQI, latest first."""
    values = [
        F.max(when(col("recency") == index + 1, col("max_aqi")))
        for index in range(HISTORY_ROWS)
    ]
    per_location = get_recent_rows(daily, HISTORY_ROWS).groupBy("location_id")
    return per_location.agg(
        F.max("date").alias("date"), array(*values).alias("history")
    )


def with_history_features(df: DataFrame) -> DataFrame:
    """Add ``max_aqi`` and the feature columns from the ``history`` array, ordered latest first."""
    history = [col("history")[index] for index in range(HISTORY_ROWS)]
    return df.withColumns({"max_aqi": history[0], **build_feature_columns(history)})


def build_latest_features(daily: DataFrame) -> DataFrame:
    """Build the features of each location's latest real row, used for its next-day forecast."""
    return with_history_features(get_latest_history(daily)).drop("history")


def has_all_features() -> Column:
    """Return a predicate that checks all features are non-null, as regression models require."""
    return sum(col(name) for name in FEATURES).isNotNull()
