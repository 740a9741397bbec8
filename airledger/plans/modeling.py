"""Plans for feature engineering, training and evaluation of baseline, random forest and challenger models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.jobs import train
from airledger.models import autoregressive, evaluation
from airledger.models.baseline import MEAN, PERSISTENCE, BaselineModel
from airledger.models.pipelines import FeatureModel
from airledger.models.regression import FOREST, fit_forest
from airledger.models.splits import TrainTestSplit, split_by_date, split_by_position
from airledger.operators import features
from airledger.operators.daily import get_latest_real_days
from airledger.operators.forecasts import get_latest_observed_days, with_severity
from airledger.operators.locations import select_location_names, with_location_name
from airledger.plans.workspace import create_working_store
from airledger.sources.store import Store
from airledger.sources.tables import DAILY, LOCATIONS, OBSERVATIONS


def recent_rows_per_location(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return each location's most recent non-interpolated daily rows, as needed for inference."""
    return features.get_recent_rows(DAILY.read_from(spark, data_dir), rows)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features with a next-day target for all locations."""
    return _load_training_examples(spark, data_dir).drop("known_on")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row per location, used as input to the next-day forecast."""
    return features.build_latest_features(DAILY.read_from(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the examples by location and date and split them 80/20 into train and test sets."""
    split = split_by_position(
        _load_training_examples(spark, data_dir).select("location_id", "date"),
        numbered=True,
    )
    return split.examples.select("location_id", "date", "row_no", "in_train", "in_test")


def readings_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's persistence forecast, severity label and alert flag directly from stored readings."""
    latest_days = get_latest_observed_days(OBSERVATIONS.read_from(spark, data_dir))
    forecasts = with_location_name(
        BaselineModel(PERSISTENCE).transform(latest_days),
        LOCATIONS.read_from(spark, data_dir),
    )
    location_name = col("name").alias("location_name")
    return with_severity(
        forecasts.select(
            "location_id", location_name, "target_date", "forecast_aqi", "model_name"
        )
    )


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the persistence baseline, and forecast each location with the reloaded model."""
    store = create_working_store(spark, data_dir, DAILY)
    forecasts = _train_and_reload_baseline(store, PERSISTENCE).forecast(
        store.read(DAILY)
    )
    return forecasts.select("location_id", "target_date", "forecast_aqi", "model_name")


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the historical-mean baseline, and forecast every location with it."""
    store = create_working_store(spark, data_dir, DAILY, LOCATIONS)
    latest_days = select_location_names(store.read(LOCATIONS)).join(
        get_latest_real_days(store.read(DAILY)), "location_id", "left"
    )
    return (
        _train_and_reload_baseline(store, MEAN)
        .transform(latest_days)
        .select(
            "location_id",
            "target_date",
            col("prediction").alias("mean_max_aqi"),
            "forecast_aqi",
            "model_name",
        )
    )


def holdout_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of the lag-1 and persistence baselines on the holdout set."""
    split = split_by_position(
        _load_training_examples(spark, data_dir).select(
            "location_id", "date", "max_aqi", "lag1", "target"
        )
    )
    return evaluation.evaluate_holdout(split).select(
        "n_test", "mae_lag1", "mae_persistence"
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the persistence and mean baselines over the full history to compare them per location."""
    return evaluation.backtest_baselines(DAILY.read_from(spark, data_dir))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-day random forest, and return metrics comparing it with the baseline."""
    report = train.train_forest(create_working_store(spark, data_dir, DAILY))
    return report.select(
        "model_name", "n_train", "n_test", "mae_lag1", "mae_forest", "beats_baseline"
    )


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the random forest, and return its predictions on the holdout set."""
    store = create_working_store(spark, data_dir, DAILY)
    split = train.build_holdout_split(store)
    predictions = train_and_reload_forest(store, split).predict(split.test)
    return predictions.select("location_id", "date", "lag1", "target", "prediction")


def forest_chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest by holding out the latest dates across all locations instead of the last locations."""
    return evaluation.fit_and_evaluate_forest(
        split_by_date(_load_training_examples(spark, data_dir))
    )


def forest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation, evaluating each month with a random forest trained only on earlier data."""
    monthly_metrics = evaluation.walk_forward(_load_training_examples(spark, data_dir))
    return monthly_metrics.select(
        "month_start", "n_train", "n_test", "mae_lag1", "mae_forest"
    )


def forest_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's learning curve to show how much history a new store needs.

    Models are trained on the first day, week and four weeks, and evaluated on the remaining data.
    """
    return evaluation.learning_curve(_load_training_examples(spark, data_dir))


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a least-squares challenger and promote it if it outperforms the baseline and the random forest."""
    report = train.try_challenger(create_working_store(spark, data_dir, DAILY))
    return report.select(
        "n_test", "mae_lag1", "mae_forest", "mae_challenger", "promote"
    )


def forest_multi_day_forecast(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Forecast recursively with the random forest, feeding each prediction into the next day's features."""
    forest = fit_forest(
        split_by_position(_load_training_examples(spark, data_dir)).train
    )
    return forest.forecast_ahead(DAILY.read_from(spark, data_dir), days)


def location_time_series_models(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Fit an autoregressive model per location and return multi-day forecasts with 90% prediction intervals."""
    models = autoregressive.fit_per_location(DAILY.read_from(spark, data_dir))
    return autoregressive.forecast_ahead(models, days)


def train_and_reload_forest(store: Store, split: TrainTestSplit) -> FeatureModel:
    """Train the random forest, save it to the store and reload it.

    If the training set is empty, nothing is saved and an unfitted placeholder is returned.
    The placeholder raises as soon as a location requires a prediction from it.
    """
    train.train_forest(store, split=split)
    return train.load_active_model(store) if split.n_train else FeatureModel(FOREST)


def _train_and_reload_baseline(store: Store, strategy: str) -> BaselineModel:
    if train.train_baseline(store, strategy):
        return train.load_baseline(store)
    return BaselineModel(strategy).fit(store.read(DAILY))


def _load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_examples(DAILY.read_from(spark, data_dir))
