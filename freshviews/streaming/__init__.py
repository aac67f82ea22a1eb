"""Structured Streaming jobs: topic ingest and stateful per-batch operators."""
