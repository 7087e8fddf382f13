"""Publish and update stored reports and facts. Every change is atomic and idempotent."""
