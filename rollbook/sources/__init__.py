"""Readers for school tables, and writers for tables, report bundles and CSV files."""
