"""Structured Streaming jobs over sales rows arriving in load order."""
