"""Shared storage: the working directory, file system access and tables with atomic commits."""
