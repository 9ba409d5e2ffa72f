"""Structured Streaming jobs. Each incrementally updates a store and can be stopped and restarted at any time."""
