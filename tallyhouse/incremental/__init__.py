"""Jobs that incrementally update warehouse tables from change feeds, without full rebuilds.

On its first run against a `target`, each job performs an initial load from the raw sources. Every
run applies the changes that landed since the last. `target` defaults to a new scratch directory.
"""
