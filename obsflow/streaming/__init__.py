"""Streaming query execution and incrementally maintained tables."""
