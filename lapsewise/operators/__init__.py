"""Skew-tolerant DataFrame operators that stay distributed when one key has a third of all rows."""
