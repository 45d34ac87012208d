"""Structured Streaming jobs: landing-file ingestion and snapshot streams."""
