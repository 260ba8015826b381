"""Structured Streaming jobs: per-interval, windowed, running and de-duplicating counts."""
