"""Structured Streaming jobs: each starts a query writing exactly-once batch outputs."""
