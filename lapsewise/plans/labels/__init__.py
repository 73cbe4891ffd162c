"""Churn label generation from payments."""
