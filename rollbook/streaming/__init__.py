"""Structured Streaming jobs that incrementally update stored tables from marks and changes."""
