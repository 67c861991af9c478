"""Batch queries over the serving tables, the topics and the event archive."""
