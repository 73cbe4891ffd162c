"""Transformations that derive churn labels and per-user features from raw tables."""
