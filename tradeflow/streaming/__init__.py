"""Structured Streaming jobs over the trade topic."""
