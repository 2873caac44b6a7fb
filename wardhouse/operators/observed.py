"""Collect the distinct values of a few string columns as observed metrics of another job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

MAX_TRACKED_VALUES = 256


class DistinctValueObserver:
    """Collects the distinct combinations of low-cardinality columns without an extra scan of a large input.

    Combinations are counted in a fixed-size sketch, so memory is bounded. The result is all or
    nothing: if there are more than ``MAX_TRACKED_VALUES``, the caller must run its own scan.
    """

    def __init__(self, *columns: str) -> None:
        self._columns = columns
        self._noted: DataFrame | None = None
        self._has_watched = False

    @contextmanager
    def watch(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` with an observation attached. The block must read it fully in a single action.

        Only the first attempt is observed, so the observation cannot cause a retried job to fail.
        """
        self._noted = None
        if self._has_watched or not set(self._columns) <= set(df.columns):
            yield df
            return

        self._has_watched = True
        observation = Observation()
        top_values = F.expr(
            f"approx_top_k(_values, {MAX_TRACKED_VALUES}, {3 * MAX_TRACKED_VALUES}) AS commonest"
        )
        keyed = df.withColumn("_values", F.to_json(F.array(*self._columns)))
        yield keyed.observe(
            observation, top_values, F.expr("count(*) AS row_count")
        ).drop("_values")

        # The sketch is exact until it fills up. After that, the third of its entries that it reports
        # omits more than it overcounts, so the counts sum to the row count only if no value is missing.
        counts = dict(observation.get["commonest"])
        if sum(counts.values()) == observation.get["row_count"]:
            combinations = F.from_json(
                F.lit(f"[{','.join(counts)}]"), "array<array<string>>"
            )
            # With one partition, a single task would hold both the partial and final hash tables of a later aggregate.
            indices = df.sparkSession.range(len(counts), numPartitions=2)
            values = F.get(combinations, F.col("id").cast("int"))
            self._noted = indices.select(
                [
                    values[position].alias(name)
                    for position, name in enumerate(self._columns)
                ]
            )

    def take(self) -> DataFrame | None:
        """Return and clear the combinations from the last ``watch``, or ``None`` if the full set is unavailable."""
        distinct_values, self._noted = self._noted, None
        return distinct_values
