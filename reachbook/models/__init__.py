"""Forecasts and statistical models, fitted on historical data aggregated in Spark."""
