"""Streaming materialized views that tolerate restarts and late-arriving records."""
