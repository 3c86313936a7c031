"""Estimation and prediction models, trained on per-group counts rather than individual records."""
