"""Test deploying models fitted and saved with plain ``pyspark.ml`` for use in the scheduled run."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql.functions import col

from airledger.jobs import hourly, notify, train
from airledger.models.pipelines import FeatureModel, UnusableModelError, feature_vector
from airledger.models.regression import fit_principal_components
from airledger.operators.features import FEATURES, build_training_examples
from airledger.plans import modeling_sql, runs
from airledger.sources.tables import (
    ALERT_STATE,
    CURRENT_RESPONSES,
    DAILY,
    FORECASTS,
    LOCATIONS,
    OUTBOX,
)
from tests.compare import run_sql
from tests.rows import at, day, feed_record, place, response, make_daily_series, values


class DoublingTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Custom pipeline stage whose output column name collides with a column used by the scheduled run."""

    def _transform(self, df):
        return df.withColumn("name", 2 * col("roll3"))


def make_select_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {expression} FROM __THIS__")


@pytest.fixture
def deploy(store, tmp_path):
    def save_and_deploy(model, name: str, *deploy_args: str) -> None:
        model.save(str(tmp_path / name))
        train.deploy_model(store, str(tmp_path / name), name, *deploy_args)

    return save_and_deploy


def test_deployed_pipeline_matches_numpy_reference(spark, sample_dir):
    examples_pdf = run_sql(modeling_sql.TRAINING_SET, sample_dir).to_pandas()
    sql = f"""
        SELECT f.*, coalesce(in_alert, false) AS was_in_alert
        FROM ({modeling_sql.LATEST_FEATURES}) f LEFT JOIN alert_state USING (location_id)
        WHERE max_aqi IS NOT NULL AND location_id IN (SELECT id FROM locations) ORDER BY location_id"""
    latest_pdf = run_sql(sql, sample_dir).to_pandas()
    x_train, x_latest = (
        pdf[list(FEATURES)].to_numpy() for pdf in (examples_pdf, latest_pdf)
    )
    x_train, x_latest = (
        (x - x_train.mean(axis=0)) / x_train.std(axis=0) for x in (x_train, x_latest)
    )
    components = np.linalg.svd(x_train, full_matrices=False).Vh[:2].T
    weights, *_ = np.linalg.lstsq(x_train @ components, examples_pdf.target)
    expected = x_latest @ components @ weights + examples_pdf.target.mean()

    result_pdf = (
        runs.deploy_saved_model(spark, sample_dir)
        .orderBy("location_id")
        .toArrow()
        .to_pandas()
    )
    assert list(result_pdf.location_id) == list(latest_pdf.location_id)
    assert list(result_pdf.model_name) == list(
        np.where(np.isnan(expected), "persistence", "custom_v1")
    )
    assert list(result_pdf.prediction) == pytest.approx(
        list(np.where(np.isnan(expected), latest_pdf.max_aqi, expected)), rel=1e-9
    )
    assert list(result_pdf.forecast_aqi) == list(result_pdf.prediction.round())
    assert list(result_pdf.event.notna()) == list(
        (result_pdf.forecast_aqi >= 100) != latest_pdf.was_in_alert
    )


def test_hourly_run_reloads_python_stages_and_supports_rollback(store, frame, deploy):
    store.write_all(
        {
            LOCATIONS: frame(LOCATIONS, [place(1), place(2)]),
            DAILY: frame(DAILY, make_daily_series(1, [30] * 15)),
        }
    )
    deploy(make_select_transformer("*, lag1 AS prediction"), "first")
    deploy(
        PipelineModel(
            [DoublingTransformer(), make_select_transformer("*, name + 0.5 AS aqi")]
        ),
        "second",
        "aqi",
    )
    responses = [
        response(location_id, location_id, [feed_record(at(16, 9), 90)])
        for location_id in (1, 2)
    ]
    hourly.run_hourly(store, frame(CURRENT_RESPONSES, responses), at(17))
    assert values(
        store.read(FORECASTS), "model_name", "target_date", "forecast_aqi"
    ) == [
        ("persistence", day(17), 90),
        ("second", day(17), 100),
    ]
    assert "Place 1" in values(store.read(OUTBOX), "subject")[0]

    train.roll_back_model(store)
    result_df = notify.forecast_and_notify(store, at(17, 1))
    assert values(
        result_df.where("location_id = 1"), "model_name", "forecast_aqi", "event"
    ) == [("first", 30, "all_clear")]
    assert values(store.read(ALERT_STATE), "in_alert") == [False, False]


def test_assembles_feature_vector_for_standalone_regressor(store, frame, deploy):
    daily_df = frame(DAILY, make_daily_series(1, [10, 50] * 8))
    examples_df = feature_vector("x").transform(build_training_examples(daily_df))
    deploy(
        DecisionTreeRegressor(featuresCol="x", labelCol="target").fit(examples_df),
        "tree",
    )
    assert values(
        train.load_active_model(store).forecast(daily_df), "model_name", "forecast_aqi"
    ) == [("tree", 10)]


def test_invalid_models_are_rejected_without_modifying_store(store, deploy, tmp_path):
    invalid_models = {
        "unfitted": Pipeline(stages=[feature_vector()]),
        "unknown input": VectorAssembler(
            inputCols=["humidity"], outputCol="prediction"
        ),
        "no prediction": feature_vector(),
        "text": make_select_transformer("*, 'high' AS prediction"),
        "drops the rest": make_select_transformer("lag1 AS prediction"),
    }
    for name, model in invalid_models.items():
        with pytest.raises(UnusableModelError):
            deploy(model, name)
    with pytest.raises(ValueError, match="short history"):
        deploy(make_select_transformer("*, lag1 AS prediction"), "persistence")
    with pytest.raises(FileNotFoundError):
        train.deploy_model(store, str(tmp_path / "nowhere"), "missing")
    with pytest.raises(FileNotFoundError):
        train.roll_back_model(store)
    assert store.outputs() == []


@pytest.mark.parametrize("odd", ["NaN", "Infinity", "1e30"])
def test_non_finite_or_overflowing_predictions_are_dropped(frame, odd):
    model = FeatureModel(
        "odd",
        make_select_transformer(f"*, if(lag1 > 5, double('{odd}'), 1D) AS prediction"),
    )
    assert values(
        model.forecast(
            frame(DAILY, make_daily_series(1, [1] * 7) + make_daily_series(2, [9] * 7))
        ),
        "location_id",
    ) == [1]


@pytest.mark.parametrize("days", [8, 12])
def test_pca_regression_predicts_mean_for_constant_features(frame, days):
    daily_df = frame(DAILY, make_daily_series(1, [40] * days))
    model = FeatureModel(
        "flat", fit_principal_components(build_training_examples(daily_df))
    )
    assert values(model.forecast(daily_df), "prediction") == [40]
