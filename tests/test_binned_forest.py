"""Test that the binned forest matches MLlib and trains on all rows of large tables without per-example state."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col

from airledger.jobs import hourly, train
from airledger.models import evaluation
from airledger.models.binned_forest import compute_bin_edges
from airledger.models.pipelines import FeatureModel
from airledger.models.regression import ForestSettings, fit_forest
from airledger.models.splits import split_by_date, split_by_position
from airledger.operators.features import FEATURES, build_training_examples
from airledger.sources.tables import CURRENT_RESPONSES, DAILY, LOCATIONS
from tests.rows import at, day, place, make_daily_series, values

BINNED_SETTINGS = ForestSettings(trees=7, max_depth=3, max_mllib_examples=0)


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib caches every example per tree"),
    )


def make_training_examples(spark, num_rows: int, lag1_expr: str, target_expr: str):
    constant_features = (f"0D AS {name}" for name in FEATURES[1:])
    return spark.range(num_rows).selectExpr(
        f"double({lag1_expr}) AS lag1",
        *constant_features,
        f"double({target_expr}) AS target",
    )


def test_learns_rare_examples_in_large_table_without_mllib(spark, without_mllib):
    examples_df = make_training_examples(
        spark, 300_000, "id >= 299940", "if(id >= 299940, 400, 20)"
    )
    forest = fit_forest(examples_df, ForestSettings(trees=7, max_depth=2))
    assert values(forest.predict(examples_df.distinct()), "target", "prediction") == [
        (20, 20),
        (400, 400),
    ]


def test_binned_forest_predictions_are_close_to_mllib(spark, sample_dir):
    examples_df = build_training_examples(DAILY.read_from(spark, sample_dir))
    settings = ForestSettings(trees=40, max_depth=6)
    scored_df = fit_forest(examples_df, settings).predict(examples_df, "mllib")
    scored_df = fit_forest(
        examples_df, replace(settings, max_mllib_examples=0)
    ).predict(scored_df, "binned")
    target, mllib_pred, binned_pred = np.array(
        values(scored_df, "target", "mllib", "binned")
    ).T
    assert np.abs(target - binned_pred).mean() == pytest.approx(
        np.abs(target - mllib_pred).mean(), rel=0.01
    )
    assert np.corrcoef(mllib_pred, binned_pred)[0, 1] > 0.99


def test_bin_edges_follow_quantiles_and_separate_low_cardinality_values(spark):
    df = spark.range(1000).selectExpr(
        "double(id - 500) AS even", "double(id > 0) AS lopsided", "3D AS constant"
    )
    assert compute_bin_edges(df, df.columns, 4) == {
        "even": [-251, -1, 249],
        "lopsided": [0],
        "constant": [],
    }


def test_binned_forest_is_independent_of_partitioning_and_arrow_batch_size(spark):
    examples_df = make_training_examples(
        spark, 40_000, "id % 97", "id % 97 + hash(id) % 40"
    )
    settings = replace(BINNED_SETTINGS, examples_per_task=20_000)
    scoring_df = examples_df.filter(col("lag1") == col("target"))
    expected = values(fit_forest(examples_df, settings).predict(scoring_df))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "777")
    try:
        assert (
            values(fit_forest(examples_df.repartition(7), settings).predict(scoring_df))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_binned_forest_handles_single_example_with_extreme_values(frame):
    daily_df = frame(
        DAILY, make_daily_series(1, [2**31 - 1, -(2**31), 0, -1, 7, 7, 7, 2**31 - 1])
    )
    assert values(
        fit_forest(build_training_examples(daily_df), BINNED_SETTINGS).forecast(
            daily_df
        ),
        "forecast_aqi",
    ) == [2**31 - 1]


@pytest.fixture
def seesaw(frame, without_mllib):
    """Return daily rows that cycle through three values, so predicting the next requires a fitted model."""
    return frame(
        DAILY,
        [
            row
            for location_id in range(5)
            for row in make_daily_series(location_id, [10, 50, 150] * 20)
        ],
    )


def test_binned_forest_save_and_load_preserves_predictions(spark, seesaw, tmp_path):
    split = split_by_position(build_training_examples(seesaw))
    forest = fit_forest(split.train, BINNED_SETTINGS)
    forest.save(spark, str(tmp_path))
    assert values(
        FeatureModel.load(spark, str(tmp_path)).predict(split.test)
    ) == values(forest.predict(split.test))


def test_binned_forest_supports_walk_forward_validation(seesaw):
    monthly_metrics_df = evaluation.walk_forward(
        build_training_examples(seesaw), BINNED_SETTINGS
    )
    assert values(monthly_metrics_df, "n_train", "n_test", "mae_forest") == [
        (120, 140, 0)
    ]


def test_hourly_run_alerts_with_saved_binned_forest(store, frame, seesaw):
    store.write_all(
        {
            DAILY: seesaw.filter(col("date") < day(60)),
            LOCATIONS: frame(LOCATIONS, [place(1)]),
        }
    )
    train.train_forest(store, BINNED_SETTINGS)
    result = hourly.run_hourly(store, frame(CURRENT_RESPONSES, []), at(60))
    assert values(result.transitions, "location_id", "forecast_aqi", "event") == [
        (1, 150, "alert")
    ]


def test_training_reports_metrics_and_saves_binned_forest(store, seesaw):
    store.write(DAILY, seesaw)
    assert values(
        train.train_forest(store, BINNED_SETTINGS), "n_train", "n_test", "mae_forest"
    ) == [(212, 53, 0)]
    assert (
        values(train.load_active_model(store).forecast(seesaw), "forecast_aqi")
        == [10] * 5
    )


def test_challenger_is_not_promoted_when_binned_forest_has_zero_error(store, seesaw):
    store.write(DAILY, seesaw)
    assert values(
        train.try_challenger(store, BINNED_SETTINGS), "mae_forest", "promote"
    ) == [(0, False)]


def test_binned_forest_supports_recursive_forecasting(seesaw):
    forecasts_df = fit_forest(
        build_training_examples(seesaw), BINNED_SETTINGS
    ).forecast_ahead(seesaw.filter("location_id = 1"), 3)
    assert values(forecasts_df, "horizon", "forecast_aqi") == [
        (1, 10),
        (2, 50),
        (3, 150),
    ]


def test_binned_forest_is_evaluated_on_latest_dates(seesaw):
    metrics_df = evaluation.fit_and_evaluate_forest(
        split_by_date(build_training_examples(seesaw)), BINNED_SETTINGS
    )
    assert values(metrics_df, "n_train", "n_test", "mae_forest") == [(210, 55, 0)]


def test_binned_forest_supports_learning_curve(seesaw):
    curve_df = evaluation.learning_curve(
        build_training_examples(seesaw), (7, 28), BINNED_SETTINGS
    )
    assert values(curve_df, "train_days", "n_train", "mae_forest") == [
        (7, 35, 0),
        (28, 140, 0),
    ]
