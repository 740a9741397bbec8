"""The model interface used by the forecasting jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class NotFittedError(RuntimeError):
    """Raised when a model that requires training is used before it has been fitted."""


class Forecaster(ABC):
    """Base class for next-day forecasting models. Subclass it to use a custom model in batch and streaming jobs."""

    # Number of latest real rows the model needs per location; None means the full history.
    history_rows: int | None = None

    @property
    def model_name(self) -> str:
        """The model name recorded in the log."""
        return type(self).__name__

    @abstractmethod
    def newest_rows(self, daily: DataFrame) -> DataFrame:
        """Return the latest real row for each location, with ``date``, ``max_aqi`` and any other model inputs."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``target_date``, ``model_name`` and ``forecast_aqi`` (null if no forecast can be made)."""

    def forecast(self, daily: DataFrame) -> DataFrame:
        """Forecast the day after each location's latest real row, dropping null forecasts."""
        return self.transform(self.newest_rows(daily)).dropna(subset=["forecast_aqi"])
