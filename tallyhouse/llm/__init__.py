"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. No other
columns are read, so they may have any name. Nothing else in the library depends on this package.
"""
