"""Forecasting models and their evaluation."""
