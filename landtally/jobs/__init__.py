"""Batch jobs that read from paths and write reports or tables."""
