"""Structured Streaming jobs that incrementally update tables as snapshots and quotes arrive."""
