"""Structured Streaming ingestion of a log folder and the live aggregates it keeps."""
