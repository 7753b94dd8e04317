"""Resumable Structured Streaming ingest of landed report files."""
