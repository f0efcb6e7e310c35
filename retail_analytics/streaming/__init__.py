"""Structured Streaming jobs: incremental log summaries, reservations and rewrites."""
