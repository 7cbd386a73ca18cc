"""Incremental ingestion of delivered review files with Structured Streaming."""
