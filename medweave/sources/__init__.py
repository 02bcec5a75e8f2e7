"""Readers and writers for tables, file directories and external tools."""
