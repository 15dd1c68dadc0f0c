"""Structured Streaming jobs that each update one table incrementally."""
