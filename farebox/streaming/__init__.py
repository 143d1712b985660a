"""Structured Streaming jobs that keep summaries and the store current."""
