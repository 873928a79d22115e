"""Staging layer: row-level filters, renames and casts on each raw table, with no shuffle."""
