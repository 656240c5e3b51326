"""Restartable Structured Streaming ingestion of review exports."""
