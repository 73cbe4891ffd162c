"""Feature encoding, training, tuning and scoring for churn models. All fitting is distributed."""
