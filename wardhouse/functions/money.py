"""Monetary sums that are deterministic regardless of partitioning.

Amounts are summed as whole cents stored in doubles. These sums are exact in any order up to 2**53
cents (90 trillion dollars), which is also where a dollar total loses cent precision.
Beyond that they round, whereas a long would overflow. They are also much faster than decimal sums.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_cents(amount_col: str) -> Column:
    """Convert the named dollar column to whole cents. Non-finite amounts become null."""
    value = F.col(amount_col)
    return F.when(is_finite(value), F.rint(value * 100))


def to_dollars(cents: Column) -> Column:
    """Convert cents to dollars."""
    return cents / 100


def sum_money(amount_col: str) -> Column:
    """Sum the finite amounts, keeping the column name. The result is null if there are none."""
    return to_dollars(F.sum(to_cents(amount_col))).alias(amount_col)
