"""Structured Streaming jobs that process incoming dump files and the change feed."""
