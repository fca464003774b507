"""Forecasting and machine learning models, with evaluation on held-out data."""
