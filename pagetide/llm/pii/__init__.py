"""PII detection and redaction using built-in Spark functions."""
