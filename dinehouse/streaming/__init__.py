"""Structured Streaming jobs over the change-capture stream."""
