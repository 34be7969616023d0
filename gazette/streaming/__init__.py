"""Structured Streaming jobs over the request log as it arrives."""
