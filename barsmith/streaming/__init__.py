"""Structured Streaming jobs over quote responses as they land."""
