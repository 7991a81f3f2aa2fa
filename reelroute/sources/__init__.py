"""Readers and writers for tables, delimited text, JSON responses and batched landing files."""
