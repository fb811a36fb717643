"""Structured Streaming jobs over arriving listing lines, requests and text files."""
