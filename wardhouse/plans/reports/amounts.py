"""Helpers for filtering and aggregating valid monetary amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import to_cents
from wardhouse.operators.execution import filter_without_recompute


def select_finite_amounts(
    facts: DataFrame, amount_col: str, *keys: str, condition: str = "cents IS NOT NULL"
) -> DataFrame:
    """Select the keys and the amount in ``cents`` from facts with non-null keys and a finite amount."""
    conditions = [condition, *[f"{key} IS NOT NULL" for key in keys]]
    return filter_without_recompute(
        facts.select(*keys, to_cents(amount_col).alias("cents")),
        " AND ".join(conditions),
    )


def select_positive_amounts(facts: DataFrame, amount_col: str, *keys: str) -> DataFrame:
    """Like ``select_finite_amounts``, but exclude negative amounts (refunds) and zeros."""
    return select_finite_amounts(facts, amount_col, *keys, condition="cents > 0")


def count_and_cents(amount_col: str | None = None) -> tuple[Column, Column]:
    """Return ``discharge_count`` and total ``cents`` aggregates, summing a dollar column or, by default, ``cents``."""
    return F.expr("count(*) AS discharge_count"), F.sum(
        to_cents(amount_col) if amount_col else "cents"
    ).alias("cents")
