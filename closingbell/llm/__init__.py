"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents, vectors or
conversations. ``jobs`` applies them to a folder of Parquet tables.
"""
