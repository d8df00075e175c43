"""Structured Streaming jobs that keep results current as deliveries arrive."""
