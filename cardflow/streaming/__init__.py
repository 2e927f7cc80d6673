"""Structured Streaming jobs over a landing folder of statement files."""
