"""Web archives in the WARC format, one gzip member per record."""
