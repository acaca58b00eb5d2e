"""Readers for the input tables, raw CSV deliveries and the telemetry topic."""
