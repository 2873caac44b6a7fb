"""Maintenance jobs for fact tables that are too large for a daily full rebuild."""
