"""Readers for registry data: typed tables and CSV files in several dialects."""
