"""Structured Streaming jobs over the verdict log."""
