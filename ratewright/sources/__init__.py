"""Readers and writers for input tables, rating text files and incrementally updated tables."""
