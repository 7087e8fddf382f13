"""Reusable DataFrame transformations for composing plans, checks and analyses."""
