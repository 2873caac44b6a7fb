"""Reusable, domain-agnostic DataFrame transformations that take column names as arguments."""
