"""Structured Streaming jobs: staged replay sources, per-batch aggregates, keyed state, custom sources."""
