"""Structured Streaming jobs over landed review files and review tables."""
