"""Structured Streaming jobs: Bronze ingest and the streaming Silver upsert."""
