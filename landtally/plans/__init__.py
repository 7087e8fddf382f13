"""Lazy DataFrame plans that convert model output to the template."""
