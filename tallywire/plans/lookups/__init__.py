"""Batch lookups against the city directory."""
