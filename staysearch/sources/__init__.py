"""Readers of the raw inputs: landed tables, listings CSV files, text-line files."""
