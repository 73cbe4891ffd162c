"""User cohort comparisons."""
