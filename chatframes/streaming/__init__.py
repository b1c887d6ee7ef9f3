"""Structured Streaming jobs over history pages as they land."""
