"""Structured Streaming jobs that consume the fact delivery feed."""
