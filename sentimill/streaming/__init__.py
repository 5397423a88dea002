"""Structured Streaming versions of the scoring and ingest jobs."""
