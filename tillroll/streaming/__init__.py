"""Structured Streaming jobs over receipt exports."""
