"""Naive baseline forecasts for benchmarking trained models."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from airledger.models.forecaster import Forecaster, NotFittedError
from airledger.operators.daily import get_latest_real_days, real_rows
from airledger.operators.forecasts import to_next_day_forecasts
from airledger.sources import files

PERSISTENCE = "persistence"
MEAN = "mean"
STRATEGIES = (PERSISTENCE, MEAN)

_MEANS_SCHEMA = "location_id bigint, prediction double"


@dataclass(frozen=True)
class BaselineModel(Forecaster):
    """Predict the next day's maximum as the current day's ('persistence') or the location's historical mean ('mean').

    The means are stored in a DataFrame with one row per location and are never collected to the driver.
    """

    strategy: str = PERSISTENCE
    means: DataFrame | None = None

    history_rows = 1

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"unknown strategy {self.strategy!r}; choose from {STRATEGIES}"
            )

    @property
    def model_name(self) -> str:
        """The strategy name."""
        return self.strategy

    def fit(self, daily: DataFrame) -> BaselineModel:
        """Return a model fitted to the real rows of ``daily``."""
        if self.strategy == PERSISTENCE:
            return self
        means = (
            real_rows(daily)
            .groupBy("location_id")
            .agg(avg("max_aqi").alias("prediction"))
        )
        return BaselineModel(MEAN, means)

    def newest_rows(self, daily: DataFrame) -> DataFrame:
        """Return the latest real row for each location."""
        return get_latest_real_days(daily)

    def transform(self, df: DataFrame) -> DataFrame:
        """Forecast the day after each row. The mean strategy predicts null for unseen locations."""
        if self.strategy == PERSISTENCE:
            predictions_df = df.withColumn("prediction", col("max_aqi").cast("double"))
        else:
            predictions_df = df.join(self._fitted_means(), "location_id", "left")
        return to_next_day_forecasts(predictions_df).withColumn(
            "model_name", lit(self.strategy)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        if self.strategy == MEAN:
            self._fitted_means().write.parquet(f"{path}/means")
        files.create_text_atomically(
            spark, f"{path}/model.json", json.dumps({"strategy": self.strategy})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BaselineModel:
        """Load a model written by :meth:`save`."""
        strategy = json.loads(files.read_text(spark, f"{path}/model.json"))["strategy"]
        if strategy != MEAN:
            return cls(strategy)
        return cls(strategy, spark.read.schema(_MEANS_SCHEMA).parquet(f"{path}/means"))

    def _fitted_means(self) -> DataFrame:
        if self.means is None:
            raise NotFittedError("fit the mean model before using it")
        return self.means
