"""Readers for stored tables, files, topics and user-defined feeds."""
