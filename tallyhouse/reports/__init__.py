"""Breakdown, trend and rollup reports over the staging tables and marts.

Each report is a DataFrame transformation, with a job that runs it directly from the raw sources.
Window functions run on pre-aggregated rows, mostly one per day, week or month, so their partitions
stay small even when the data is skewed towards one customer, product or project.
"""
