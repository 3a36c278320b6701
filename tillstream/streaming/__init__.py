"""Structured Streaming jobs: windowed summaries, ingest, deduplication, publishing."""
