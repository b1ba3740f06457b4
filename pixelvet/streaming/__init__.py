"""Structured Streaming jobs that incrementally update metrics, logs and predictions."""
