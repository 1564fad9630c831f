"""Structured Streaming jobs over the console request log."""
