"""Prediction, forecasting, clustering and topic models trained on order data."""
