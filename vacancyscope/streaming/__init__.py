"""Structured Streaming versions of the statistics and the ingest steps."""
