"""Structured Streaming jobs over a landing folder of flight files."""
