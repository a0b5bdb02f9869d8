"""Structured Streaming jobs over arriving transaction extracts."""
