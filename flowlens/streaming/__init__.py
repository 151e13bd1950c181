"""Structured Streaming jobs over the flow topic."""
