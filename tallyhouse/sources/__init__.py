"""Read raw sources and their change feeds, and store results."""
