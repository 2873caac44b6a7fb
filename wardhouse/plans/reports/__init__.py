"""Analytical reports on the star schema.

Facts are aggregated before joins, so a skewed facility or code key shuffles only a few rows per
task. Monetary sums ignore null and non-finite amounts and are null if no valid amount remains.
Strings compare exactly and sort by code point. Duplicate facts are counted unless otherwise noted.
"""
