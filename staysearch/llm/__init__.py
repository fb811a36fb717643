"""Preparation of large text corpora for training language models.

Every module holds one operation on DataFrames: personal data, licence
notices, URL lists, quality, repeated lines, near copies, benchmark leaks,
tokenizing, and exact vector search.  ``jobs`` runs them on landed tables.
"""
