"""Comparing and tuning churn models."""
