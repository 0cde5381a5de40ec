"""Runs that write the published tables, and refreshes that keep stored tables current."""
