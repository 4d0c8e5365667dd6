"""Readers and writers for input tables, text file feeds, CSV files and stored outputs."""
