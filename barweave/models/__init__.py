"""Forecasting models: per-ticker walk-forward training and market-wide fits."""
