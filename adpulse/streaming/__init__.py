"""Structured Streaming jobs that keep the event store and rollups current."""
