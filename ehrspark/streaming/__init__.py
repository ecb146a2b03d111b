"""Incremental loads and maintained study tables as Structured Streaming queries."""
