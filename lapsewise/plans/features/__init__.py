"""Per-user feature engineering."""
