"""Data profiling for the input tables."""
