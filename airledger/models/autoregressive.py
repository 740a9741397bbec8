"""Per-location autoregressive models, fitted using only aggregations.

Daily maxima are modelled on a log scale so that smoke spikes do not dominate the fit. Each
location's autocovariances are computed in a single shuffle. The Durbin-Levinson recursion then solves
the Yule-Walker equations for every order up to a maximum, and the Bayesian information criterion (BIC)
selects the order. Lags are calendar days, and missing days are imputed with the mean; this keeps the
autocovariance matrix positive definite, so every fitted model is stable.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    max_by,
    reverse,
    sequence,
    sqrt,
    struct,
    unix_date,
    zip_with,
)

from airledger.functions.numbers import round_half_even
from airledger.operators.daily import real_rows

AUTOREGRESSIVE = "autoregressive_v1"
MAX_ORDER = 3

# Keeps the BIC finite for a location with a constant series.
_VARIANCE_FLOOR = 1e-12

_INT32_MAX = 2**31 - 1


def fit_per_location(daily: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Fit one model for each location with at least one measured day.

    Each row holds the ``level``, ``coefficients`` and innovation ``variance`` on the log scale, plus
    the state needed to forecast from the latest ``date``: the ``recent`` deviations, newest first.
    """
    models = _compute_autocovariances(daily, max_order).withColumns(
        {
            "coefficients0": array().cast("array<double>"),
            "variance0": col("covariances")[0],
        }
    )
    for order in range(1, max_order + 1):
        prev_coeffs = col(f"coefficients{order - 1}")
        variance = col(f"variance{order - 1}")
        explained_cov = _dot_product(
            reverse(prev_coeffs), F.slice("covariances", 2, order)
        )
        reflection = col("reflection")
        updated_coeffs = zip_with(
            prev_coeffs,
            reverse(prev_coeffs),
            lambda coeff, reversed_coeff: coeff - col("reflection") * reversed_coeff,
        )
        models = models.withColumn(
            "reflection",
            (col("covariances")[order] - explained_cov) / (variance + _VARIANCE_FLOOR),
        ).withColumns(
            {
                f"coefficients{order}": array_append(updated_coeffs, reflection),
                f"variance{order}": variance * (1 - reflection * reflection),
            }
        )

    days = col("fitted_days")
    candidates = [
        struct(
            (
                days * log(col(f"variance{order}") + _VARIANCE_FLOOR)
                + order * log(days)
            ).alias("criterion"),
            col(f"coefficients{order}").alias("coefficients"),
            col(f"variance{order}").alias("variance"),
        )
        for order in range(max_order + 1)
    ]
    return models.withColumn("best", array_min(array(*candidates))).select(
        "location_id",
        "date",
        "fitted_days",
        "level",
        "best.coefficients",
        "best.variance",
        "recent",
    )


def forecast_ahead(models: DataFrame, days: int, coverage: float = 0.9) -> DataFrame:
    """Return the median forecast and a prediction interval of the given coverage for each model and ``horizon``."""
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)

    def extend_series(initial: Column) -> Column:
        """Extend a newest-first series by ``days`` steps of the AR recursion."""
        return aggregate(
            sequence(lit(1), lit(days)),
            initial,
            lambda series, _: array_prepend(
                series, _dot_product(col("coefficients"), series)
            ),
        )

    # The forecast error is the sum of all innovations up to the horizon, weighted by the impulse response.
    unit_impulse = array(lit(1.0))
    paths_df = models.withColumns(
        {
            "path": extend_series(col("recent")),
            "echoes": reverse(extend_series(unit_impulse)),
        }
    )
    horizons_df = paths_df.withColumn("horizon", explode(sequence(lit(1), lit(days))))
    impulse_response = F.slice("echoes", 1, col("horizon"))
    log_forecast = col("level") + col("path")[days - col("horizon")]
    margin = z_score * sqrt(
        col("variance") * _dot_product(impulse_response, impulse_response)
    )
    return horizons_df.select(
        "location_id",
        "horizon",
        date_add("date", "horizon").alias("target_date"),
        lit(AUTOREGRESSIVE).alias("model_name"),
        _to_aqi(log_forecast).alias("forecast_aqi"),
        _to_aqi(log_forecast - margin).alias("lower_aqi"),
        _to_aqi(log_forecast + margin).alias("upper_aqi"),
        array_size("coefficients").alias("ar_order"),
        "fitted_days",
    )


def _compute_autocovariances(daily: DataFrame, max_order: int) -> DataFrame:
    location_window = Window.partitionBy("location_id").orderBy("day")
    unbounded_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = [
        coalesce(
            F.max("deviation").over(location_window.rangeBetween(-lag, -lag)), lit(0.0)
        )
        for lag in range(max_order + 1)
    ]
    series_df = (
        real_rows(daily)
        .dropna(subset=["max_aqi"])
        .withColumns(
            {"day": unix_date("date"), "value": log1p(greatest("max_aqi", lit(0)))}
        )
        .withColumn("level", avg("value").over(unbounded_window))
        .withColumn("deviation", col("value") - col("level"))
        .withColumn("lagged", array(*lagged))
    )
    autocovariances = [
        avg(col("deviation") * col("lagged")[lag]) for lag in range(max_order + 1)
    ]
    return series_df.groupBy("location_id").agg(
        F.max("date").alias("date"),
        count("*").alias("fitted_days"),
        F.max("level").alias("level"),
        array(*autocovariances).alias("covariances"),
        max_by("lagged", "date").alias("recent"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, truncated to the shorter length."""
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _to_aqi(value: Column) -> Column:
    return round_half_even(
        least(expm1(greatest(value, lit(0.0))), lit(float(_INT32_MAX)))
    )
