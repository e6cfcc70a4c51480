"""Tracked ingestion on Spark: files are registered once, stored raw, and merged into typed tables."""
