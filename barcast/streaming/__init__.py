"""Structured Streaming jobs: ingest into bronze, silver upsert, live latest bar,
forecast refresh."""
