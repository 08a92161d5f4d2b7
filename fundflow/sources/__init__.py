"""Readers and writers for input tables, the warehouse, page directories and relational databases."""
