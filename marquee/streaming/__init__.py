"""Structured Streaming jobs: staging CSV files as they land, applying the delivery feed."""
