"""Structured Streaming jobs: continuous ingestion and incrementally updated result tables."""
