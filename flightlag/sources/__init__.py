"""Readers and writers for tables, CSV files, topics and incrementally updated tables."""
