"""Streaming jobs that incrementally update labels and features as payment and log files arrive."""
