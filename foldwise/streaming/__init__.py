"""Structured Streaming jobs and the incremental totals store."""
