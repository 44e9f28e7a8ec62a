"""Structured Streaming jobs: incremental ingestion, append copies, keyed state, running aggregates."""
