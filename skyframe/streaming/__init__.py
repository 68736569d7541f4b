"""Structured Streaming jobs over the flight message feed."""
