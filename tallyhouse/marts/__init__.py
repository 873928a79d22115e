"""Transformations that build reporting marts and intermediate summaries from staged DataFrames."""
