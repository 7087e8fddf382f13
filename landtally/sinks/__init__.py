"""Writers for reports and tables, and the matching readers."""
