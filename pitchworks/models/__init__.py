"""Forecasting, clustering and recommendation models, each evaluated against a simple baseline."""
