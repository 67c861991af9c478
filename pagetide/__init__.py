"""Ingest, storage and analytics for streams of page-creation events, on Apache Spark."""

__version__ = "0.1.0"
