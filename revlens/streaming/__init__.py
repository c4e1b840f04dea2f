"""Structured Streaming versions of the revenue figures, run states and CSV ingest."""
