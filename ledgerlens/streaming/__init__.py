"""Structured Streaming versions of the reports and incremental ingest of arriving export files."""
