"""Structured Streaming jobs that ingest topics into bronze and update tables incrementally."""
