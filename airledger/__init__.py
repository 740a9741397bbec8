"""Air-quality readings, daily series, forecasts and alerts on Apache Spark."""

__version__ = "0.1.0"
