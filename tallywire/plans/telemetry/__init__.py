"""Lookup service metrics from the access log: hit rates, cache usage and latency."""
