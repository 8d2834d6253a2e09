"""Structured Streaming jobs over the feed of review changes."""
