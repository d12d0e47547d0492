"""Structured Streaming jobs over the event archive."""
