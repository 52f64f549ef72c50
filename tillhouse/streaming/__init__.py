"""Structured Streaming jobs. Their output is independent of batching, arrival order and restarts."""
