"""Readers for tables, CSV files, databases and message topics."""
