"""Operators for preparing text corpora: filtering, deduplication, scans and tokens."""
