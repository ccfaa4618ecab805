"""Structured Streaming jobs over the history tables."""
