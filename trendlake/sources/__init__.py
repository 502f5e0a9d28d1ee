"""Readers and writers for files, zones, tables and databases."""
