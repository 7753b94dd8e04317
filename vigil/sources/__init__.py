"""Readers and writers: tables, landed pages, the archive, the cache, CSV."""
