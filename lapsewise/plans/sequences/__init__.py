"""Building per-user activity sequences."""
