"""Replay-safe Spark jobs that turn a feed of JSON observations into query-ready time series."""

__version__ = "0.1.0"
