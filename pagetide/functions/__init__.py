"""Column expressions for timestamps and JSON parsing."""
