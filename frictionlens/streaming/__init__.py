"""Structured Streaming variants of ingest, extraction and alert state."""
