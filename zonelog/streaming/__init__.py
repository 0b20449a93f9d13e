"""Structured Streaming versions of the ingest, check and count jobs."""
