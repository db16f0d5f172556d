"""Structured Streaming jobs that keep aggregates current."""
