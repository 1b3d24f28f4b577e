"""Structured Streaming jobs over arriving alignment records."""
