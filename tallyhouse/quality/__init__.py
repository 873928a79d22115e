"""Data quality checks for raw sources and marts. Violations are reported, never raised."""
