"""Structured Streaming jobs over the order export and the status feed."""
