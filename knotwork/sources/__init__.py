"""Readers and writers for input tables, published files, merged tables and intermediate results."""
