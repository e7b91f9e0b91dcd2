"""Structured Streaming versions of the hourly metrics and of ingestion."""
