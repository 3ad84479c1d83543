"""Structured Streaming jobs over arriving claims and uploads."""
