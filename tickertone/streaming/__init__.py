"""Structured Streaming versions of the ingest and sentiment jobs."""
