"""Structured Streaming forms of the ingest job and of the publisher."""
