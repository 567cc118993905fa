"""Structured Streaming versions of the watch."""
