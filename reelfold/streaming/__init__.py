"""Structured Streaming jobs that incrementally update tables as ratings and responses arrive."""
