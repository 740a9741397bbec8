"""Numeric helpers for interpolation, forecasting and model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, sqrt


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, with ties to even. Return null on integer overflow."""
    return rint(value).try_cast("int")


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``start`` and ``end`` at ``fraction``, returning a double."""
    return start + (end.cast("double") - start) * fraction


def prediction_error(predicted: str, actual: str) -> Column:
    """Return ``predicted - actual``, computed as a double to avoid integer overflow."""
    return col(predicted).cast("double") - col(actual)


def mae(predicted: str, actual: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(prediction_error(predicted, actual)))


def rmse(predicted: str, actual: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = prediction_error(predicted, actual)
    return sqrt(avg(error * error))
