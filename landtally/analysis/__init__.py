"""Analyses of model output and published reports."""
