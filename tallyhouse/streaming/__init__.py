"""Incremental jobs that ingest new files from a directory with Structured Streaming."""
