"""Incremental ingestion of landing transaction files with Structured Streaming."""
