"""Structured Streaming jobs: the ingest pipeline, its side outputs and the live views."""
