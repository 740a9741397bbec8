"""Wrap any fitted ``pyspark.ml`` model as a forecaster, with scoring, validation, saving and loading."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import PipelineModel, PredictionModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    date_add,
    forall,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from airledger.functions.numbers import round_half_even
from airledger.models.baseline import PERSISTENCE
from airledger.models.forecaster import Forecaster, NotFittedError
from airledger.operators.features import (
    FEATURES,
    HISTORY_ROWS,
    has_all_features,
    build_latest_features,
    get_latest_history,
    with_history_features,
)
from airledger.operators.forecasts import to_next_day_forecasts
from airledger.sources import files


class UnusableModelError(ValueError):
    """Raised when a saved model cannot produce a numeric prediction from the features."""


@dataclass(frozen=True)
class FeatureModel(Forecaster):
    """A named forecaster backed by fitted ``stages`` that predict from the five features.

    ``stages`` can be any ``pyspark.ml`` transformer, usually a ``PipelineModel`` with its own
    preprocessing. It receives the features as non-null double columns, must pass other columns
    through, and must add ``prediction_column``. Any other columns it adds are dropped.

    Fitting on an empty training set yields an unfitted model (``is_blank``). It has no stages,
    predicts null, and raises ``NotFittedError`` if a location's forecast requires a model.
    """

    name: str
    stages: Transformer | None = None
    prediction_column: str = "prediction"

    history_rows = HISTORY_ROWS

    @property
    def model_name(self) -> str:
        """The name recorded on this model's forecasts."""
        return self.name

    @property
    def is_blank(self) -> bool:
        """Whether the model has no fitted stages because the training set was empty."""
        return self.stages is None

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unrounded prediction, or null if any feature is null or the prediction is NaN."""
        if self.is_blank:
            return df.withColumn(output_col, lit(None).cast("double"))
        scored = self._apply(df)
        prediction = when(
            has_all_features() & ~isnan("_predicted"), col("_predicted").cast("double")
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def newest_rows(self, daily: DataFrame) -> DataFrame:
        """Return the latest observed row for each location, with its features."""
        return build_latest_features(daily)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return a next-day forecast for each row.

        Rows with a missing feature fall back to the persistence baseline, as recorded in ``model_name``.
        """
        if self.is_blank and not df.filter(has_all_features()).isEmpty():
            raise NotFittedError(
                f"a location needs the model {self.name}, but none has been trained"
            )
        with_fallback = self.predict(df).withColumns(
            {
                "model_name": when(has_all_features(), self.name).otherwise(
                    PERSISTENCE
                ),
                "prediction": when(has_all_features(), col("prediction")).otherwise(
                    col("max_aqi")
                ),
            }
        )
        return to_next_day_forecasts(with_fallback)

    def forecast_ahead(self, daily: DataFrame, days: int) -> DataFrame:
        """Forecast multiple days for each location with a complete history, one row per ``horizon``.

        Forecasting is recursive: each rounded forecast becomes the latest history value for the next
        horizon. All horizons are computed in a single pass over one row per location.
        """
        df = get_latest_history(daily).filter(
            forall("history", lambda value: value.isNotNull())
        )
        step_cols = [f"day{horizon}" for horizon in range(1, days + 1)]
        for horizon, step_col in enumerate(step_cols, start=1):
            forecast = struct(
                lit(horizon).alias("horizon"),
                date_add("date", horizon).alias("target_date"),
                *FEATURES,
                round_half_even("prediction").alias("forecast_aqi"),
            )
            df = (
                self.predict(with_history_features(df))
                .withColumn(step_col, forecast)
                .drop("prediction")
            )
            df = df.withColumn(
                "history", array_prepend("history", col(step_col)["forecast_aqi"])
            )
        return df.select("location_id", inline(array(*step_cols))).dropna(
            subset=["forecast_aqi"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The ``stages`` subdirectory uses the ``pyspark.ml`` format."""
        if self.is_blank:
            raise NotFittedError(
                "a model that was fitted to no examples cannot be saved"
            )
        self.stages.write().save(f"{path}/stages")
        metadata = {"name": self.name, "prediction_column": self.prediction_column}
        files.create_text_atomically(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(stages=_load_stages(spark, f"{path}/stages"), **metadata)

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        path: str,
        name: str,
        prediction_column: str = "prediction",
    ) -> FeatureModel:
        """Import any saved ``pyspark.ml`` model and validate that it can forecast.

        A standalone regressor is assumed to take a single feature vector in ``FEATURES`` order. Python
        stage classes must be importable. Raises ``FileNotFoundError`` if there is no model at ``path``,
        and :class:`UnusableModelError` if it is unfitted or incompatible with the features.
        """
        stages = _load_stages(spark, path)
        if not isinstance(stages, Transformer):
            raise UnusableModelError(
                f"the {type(stages).__name__} at {path} has not been fitted"
            )
        if isinstance(stages, PredictionModel):
            stages = PipelineModel([feature_vector(stages.getFeaturesCol()), stages])
        model = cls(name, stages, prediction_column)
        try:
            predicted = model._apply(
                spark.range(0).select(
                    *(col("id").alias(feature) for feature in FEATURES)
                )
            )
        except (AnalysisException, IllegalArgumentException) as error:
            raise UnusableModelError(
                f"{path} does not turn {FEATURES} into {prediction_column}"
            ) from error
        if not isinstance(predicted.schema["_predicted"].dataType, NumericType):
            raise UnusableModelError(
                f"the {prediction_column} of the model at {path} is not a number"
            )
        return model

    def _apply(self, df: DataFrame) -> DataFrame:
        """Add ``_predicted``. Input columns are packed into a struct to avoid name collisions with stage outputs."""
        feature_exprs = (f"coalesce(double({name}), 0) AS {name}" for name in FEATURES)
        scored = self.stages.transform(
            df.selectExpr("struct(*) AS _row", *feature_exprs)
        )
        return scored.select("_row.*", col(self.prediction_column).alias("_predicted"))


def feature_vector(output_col: str = "features") -> VectorAssembler:
    """Return a stage that assembles the features into a vector column."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output_col)


def _load_stages(spark: SparkSession, path: str) -> Transformer:
    if not files.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"there is no saved model at {path}")
    return DefaultParamsReader.loadParamsInstance(path, spark)
