"""Test per-location autoregressive models against a NumPy reference and on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, posexplode

from airledger.functions.numbers import mae
from airledger.models.autoregressive import fit_per_location, forecast_ahead
from airledger.operators.accuracy import with_actuals
from airledger.operators.daily import get_latest_real_days
from airledger.plans.modeling import location_time_series_models
from airledger.sources.tables import DAILY
from tests.rows import daily_row, day, make_daily_series, values


def simulate_ar_series(
    coefficients: list[float], num_days: int, seed: int
) -> list[int | None]:
    """Simulate daily maxima from a log-scale autoregressive process, with a few missing values."""
    rng = np.random.default_rng(seed)
    series = [0.0] * 3
    for _ in range(num_days):
        series.append(
            sum(weight * value for weight, value in zip(coefficients, series[::-1]))
            + rng.normal(0, 0.3)
        )
    return [
        None if index % 97 == 50 else round(60 * np.exp(value))
        for index, value in enumerate(series[3:])
    ]


def test_fit_and_forecast_match_direct_yule_walker_solution(frame):
    true_coefficients = {0: [], 1: [0.7], 2: [0.5, -0.5], 3: [0.2, 0.1, 0.5]}
    observed = {
        order: simulate_ar_series(weights, 900, seed=order)
        for order, weights in true_coefficients.items()
    }
    models_df = fit_per_location(
        frame(
            DAILY,
            [
                row
                for order in true_coefficients
                for row in make_daily_series(order, observed[order])
            ],
        )
    )
    forecasts = values(
        forecast_ahead(models_df, 4),
        "location_id",
        "horizon",
        "forecast_aqi",
        "upper_aqi",
    )

    for order, coefficients, variance in values(
        models_df, "location_id", "coefficients", "variance"
    ):
        log_aqi = np.log1p(np.array(observed[order], dtype=float))
        log_mean, num_observed = np.nanmean(log_aqi), np.isfinite(log_aqi).sum()
        centered = list(np.nan_to_num(log_aqi - log_mean))
        autocovariances = (
            np.correlate(centered, centered, "full")[len(centered) - 1 :] / num_observed
        )
        lags = np.arange(order)
        expected_coefficients = np.linalg.solve(
            autocovariances[abs(lags[:, None] - lags)], autocovariances[lags + 1]
        )
        assert coefficients == pytest.approx(
            expected_coefficients
        ) and expected_coefficients == pytest.approx(true_coefficients[order], abs=0.1)
        assert variance == pytest.approx(
            autocovariances[0] - expected_coefficients @ autocovariances[lags + 1]
        )

        impulse_response = [0.0, 0.0, 1.0]
        for horizon in range(1, 5):
            centered.append(expected_coefficients @ centered[::-1][:order])
            margin = 1.6448536 * np.sqrt(
                variance * np.dot(impulse_response, impulse_response)
            )
            median, upper = (
                round(np.expm1(log_mean + centered[-1] + offset))
                for offset in (0, margin)
            )
            assert (order, horizon, median, upper) in forecasts
            impulse_response.append(
                expected_coefficients @ impulse_response[::-1][:order]
            )


def test_handles_constant_short_and_unobserved_series(frame):
    rows = (
        make_daily_series(1, [42] * 20)
        + make_daily_series(2, [7])
        + make_daily_series(3, [None])
        + [daily_row(4, 1, 9, estimate=True)]
    )
    forecasts_df = forecast_ahead(
        fit_per_location(
            frame(
                DAILY,
                rows + make_daily_series(5, [2**31 - 1]) + make_daily_series(6, [-1]),
            )
        ),
        1,
    )
    assert values(
        forecasts_df, "location_id", "target_date", "forecast_aqi", "ar_order"
    ) == [
        (1, day(21), 42, 0),
        (2, day(2), 7, 0),
        (5, day(2), 2**31 - 1, 0),
        (6, day(2), 0, 0),
    ]


def test_prediction_interval_bounds_are_ordered_for_edge_case_series(
    spark, awkward_dir
):
    rows = values(
        location_time_series_models(spark, awkward_dir),
        "lower_aqi",
        "forecast_aqi",
        "upper_aqi",
    )
    assert len(rows) == 3 * 9
    assert all(0 <= lower <= median <= upper for lower, median, upper in rows)


def test_outperforms_persistence_baseline_on_held_out_days(spark, sample_dir):
    # Truncate each series at several cutoff dates and fit each copy under its own synthetic location ID.
    cutoffs = posexplode(
        lit([day(day_number) for day_number in range(-30, 14, 4)])
    ).alias("cut", "cut_date")
    replicated_df = DAILY.read_from(spark, sample_dir).select("*", cutoffs)
    daily_df = replicated_df.withColumn(
        "location_id", col("location_id") * 100 + col("cut")
    )
    train_df = daily_df.filter(col("date") <= col("cut_date")).dropna(
        subset=["max_aqi"]
    )

    forecasts_df = forecast_ahead(fit_per_location(train_df), 3).join(
        get_latest_real_days(train_df), "location_id"
    )
    in_interval = (
        col("actual_aqi").between(col("lower_aqi"), col("upper_aqi")).cast("int")
    )
    by_horizon = with_actuals(forecasts_df, daily_df, real_only=True).groupBy("horizon")
    metrics = by_horizon.agg(
        mae("forecast_aqi", "actual_aqi"),
        mae("max_aqi", "actual_aqi"),
        avg(in_interval),
    ).collect()

    assert len(metrics) == 3
    for _, model_mae, persistence_mae, coverage in metrics:
        assert model_mae < 0.95 * persistence_mae
        assert 0.85 < coverage < 0.95
