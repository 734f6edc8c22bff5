"""Structured Streaming jobs that keep the panel and the landing verdicts current."""
