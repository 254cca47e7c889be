"""Structured Streaming jobs over arriving prediction and count rows."""
