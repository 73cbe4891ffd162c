"""Training churn models."""
