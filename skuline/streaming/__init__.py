"""Structured Streaming jobs over delivered files."""
