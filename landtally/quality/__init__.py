"""Data quality checks for what the conversion would silently drop, duplicate or pass through."""
