"""Batch jobs that build, repair and compact the serving tables and their derived tables."""
