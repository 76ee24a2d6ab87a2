"""Structured Streaming jobs that incrementally update tables as orders and lines arrive."""
