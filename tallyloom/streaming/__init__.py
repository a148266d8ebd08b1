"""Structured Streaming jobs that incrementally update a stored result."""
