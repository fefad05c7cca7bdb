"""Structured Streaming jobs and their shared helpers."""
