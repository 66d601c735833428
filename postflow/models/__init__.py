"""Imputation, profile clustering, forecasting and recommendation models trained on the archive."""
