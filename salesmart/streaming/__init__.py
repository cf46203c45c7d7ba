"""Continuous and re-runnable ingest with Structured Streaming."""
