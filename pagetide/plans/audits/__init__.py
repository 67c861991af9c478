"""Data quality checks for the feed, the topics and the serving tables."""
