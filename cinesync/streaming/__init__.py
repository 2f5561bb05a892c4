"""Structured Streaming jobs over the change stream."""
