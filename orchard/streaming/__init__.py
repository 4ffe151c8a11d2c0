"""Structured Streaming jobs over review files."""
