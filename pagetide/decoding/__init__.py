"""Decode feed lines and message bytes into typed rows, for both batch and streaming DataFrames."""
