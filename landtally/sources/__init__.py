"""Readers for model output, CSV exports and settings."""
