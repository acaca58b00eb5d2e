"""Structured Streaming jobs. All can be stopped and resumed, and none drops late data."""
