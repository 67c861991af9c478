"""Report and lookup queries over the serving tables."""
