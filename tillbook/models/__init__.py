"""Baselines, forecasts and classifiers fitted on Spark."""
