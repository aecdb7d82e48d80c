"""Structured Streaming jobs that clean export lines as files land."""
