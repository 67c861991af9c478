"""Data sources and sinks: the feed, topics, data folders and Parquet tables."""
