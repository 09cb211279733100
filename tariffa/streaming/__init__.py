"""Structured Streaming jobs over arriving declarations and uploads."""
