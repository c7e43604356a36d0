"""Structured Streaming jobs that incrementally update calendar-aware tables."""
