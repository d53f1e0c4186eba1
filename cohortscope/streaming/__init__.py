"""Structured Streaming versions of the dashboard tables."""
