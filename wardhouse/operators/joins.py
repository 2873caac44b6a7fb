"""Fact-to-dimension joins and as-of joins to versioned records."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.ordered import with_running_totals, with_time_buckets
from wardhouse.sources.scratch import materialize

FACTS_PER_LOT = 100_000


class Dimension(NamedTuple):
    """A dimension table, its join key on each side, and its label columns as ``{alias: source column}``.

    Set ``large`` if the dimension may be too big to broadcast.
    """

    rows: DataFrame
    key: str
    fact_key: str
    labels: Mapping[str, str]
    large: bool = False

    def per_key(self) -> DataFrame:
        """Return one row per key, aliased to ``fact_key``, with each label's minimum and the row count ``listings``.

        Joining to this never fans out the facts. Weighting an aggregate by ``listings`` gives the
        same result as the plain join without producing its rows.
        """
        label_aggs = [F.min(column).alias(name) for name, column in self.labels.items()]
        join_key = F.col(self.key).alias(self.fact_key)
        return self.rows.groupBy(join_key).agg(
            F.count("*").alias("listings"), *label_aggs
        )

    def label(self, facts: DataFrame, *labels: str, how: str = "left") -> DataFrame:
        """Join the minimum value of each given label to facts already aggregated by the join key."""
        return facts.join(
            self.per_key().select(self.fact_key, *labels), self.fact_key, how
        )


def _salted_join(facts: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Join with hot keys salted into buckets of about ``FACTS_PER_LOT`` facts, replicating their dimension rows.

    The hot-key lookup has at most one row per ``FACTS_PER_LOT`` facts. The salt is a hash of the
    fact's values, so it is deterministic across task retries.
    """
    salt_counts = facts.groupBy(key).agg(
        F.expr(f"int(ceil(count(*) / {FACTS_PER_LOT})) AS _lots")
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter("_lots > 1")))
    num_salts = F.coalesce("_lots", F.lit(1))
    salted = facts.join(hot_keys, key, "left").withColumn(
        "_lot", F.pmod(F.hash(*facts.columns), num_salts)
    )
    replicated = dimension_df.join(hot_keys, key, "left").withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_lots")
        .join(materialize(replicated.drop("_lots")), [key, "_lot"])
        .drop("_lot")
    )


def join_dimension(facts: DataFrame, dimension: Dimension) -> DataFrame:
    """Inner join facts to a dimension. Null or unmatched keys are dropped; duplicate dimension keys fan out.

    Spark broadcasts the dimension if it is small enough, and otherwise handles skew adaptively. That
    only applies at hundreds of megabytes or more, so hot keys of a ``large`` dimension are salted first.
    """
    columns = {dimension.fact_key: dimension.key, **dimension.labels}
    dimension_df = dimension.rows.select(
        *[F.col(column).alias(name) for name, column in columns.items()]
    )
    if dimension.large:
        return _salted_join(facts, dimension_df, dimension.fact_key)
    return facts.join(dimension_df, dimension.fact_key)


def star_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Join facts to several dimensions, returning the fact columns followed by each dimension's labels."""
    joined = facts
    for dimension in dimensions:
        joined = join_dimension(joined, dimension)
    return joined.select(
        *facts.columns, *[name for dimension in dimensions for name in dimension.labels]
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    times: DataFrame | None = None,
) -> DataFrame:
    """Add ``as_of``, the time of the key's latest change at or before each event, or null if there is none.

    Both inputs need the ``key`` and ``time`` columns. They are unioned into one timeline that is
    scanned per time bucket, which avoids pairing an event with multiple changes and spreads a hot
    key over many tasks. Aggregate by key and ``as_of`` before joining the change's attributes.
    See ``with_time_buckets`` for ``times``.
    """
    change_times = changes.filter(F.col(key).isNotNull()).select(key, time).distinct()
    timeline = events.unionByName(
        change_times.withColumn("_change", F.col(time)), allowMissingColumns=True
    )
    is_event = F.col("_change").isNull()
    timeline = with_time_buckets(timeline, time, times)
    return (
        with_running_totals(
            timeline, [key], [time, is_event], F.col("period"), ["_change"], F.max
        )
        .filter(is_event)
        .select(*events.columns, F.col("_change_before").alias("as_of"))
    )
