"""Structured Streaming jobs over the exchange stream and the question log."""
