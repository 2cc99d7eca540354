"""Data quality checks for source rows that the marts would silently drop, duplicate or miscount."""
