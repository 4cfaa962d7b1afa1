"""Structured Streaming jobs.

These jobs use no watermarks, because corrections are valid even when they arrive years late. Every sink
is idempotent, so Spark can safely replay a micro-batch after a failure.
"""
