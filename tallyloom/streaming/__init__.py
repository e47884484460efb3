"""Structured Streaming jobs over delivered census lines."""
