"""Retry-safe stored tables and topic writers."""
