"""Structured Streaming jobs that incrementally update stored tables with exactly-once semantics.

Each job processes all available data and stops; rerunning it with the same `target` resumes where
it left off. Data can arrive weeks late, so jobs use no watermark and never drop late rows.
"""
