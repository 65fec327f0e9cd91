"""Structured Streaming jobs: running totals upserted into tables."""
