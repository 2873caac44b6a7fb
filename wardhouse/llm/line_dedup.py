"""Incremental, reversible deduplication of lines that occur in many documents.

A line's key is the 128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z.
A ``LineIndex`` holds three tables:

- ``references``: which documents contain which keys
- ``counts``: each key's exact ``n_docs``, and its ``owner``, the largest of those ``doc_id``s
- ``filters``: one cuckoo filter per shard, containing that shard's repeated keys

The filters use a few bytes per repeated key and rule out most lines before any shuffle. The exact
counts eliminate false positives and determine when a key is added to or removed from its filter.
"""

from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    apply_arrow_batched,
    ship_library,
    unique_column_name,
    whole_text,
)
from wardhouse.llm.cuckoo import CuckooFilter, FilterFullError, FilterShards
from wardhouse.llm.words import expand_counts
from wardhouse.operators.execution import SHUFFLE_PARTITIONS
from wardhouse.sources.scratch import materialize, materialize_with_metric

BROADCAST_FILTER_BYTES = 128 << 20

_KEY_COLUMNS = ["high", "low"]
_KEYED_LINE_TYPE = pa.struct(
    {"line_no": pa.int32(), "high": pa.int64(), "low": pa.int64()}
)
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, owner long",
    "filters": "shard long, buckets binary",
}


@dataclass(frozen=True)
class LineRules:
    """A line counts as repeated if it has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents.

    Each task holds the repeated keys of one shard. ``shards`` defaults to the number of shuffle partitions.
    """

    min_chars: int = 20
    min_docs: int = 3
    shards: int | None = None


def _compute_line_keys(
    rules: LineRules, filters: Broadcast | None, texts: pa.Array
) -> pa.ListArray:
    """Return, per text, the line number and key of each line that meets ``min_chars`` and matches the filters, if given."""
    lines = pc.split_pattern(texts, "\n")
    text_indices, line_numbers = expand_counts(lines.value_lengths().to_numpy())
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    selected = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rules.min_chars)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, keys.take(selected).cast(pa.binary()).to_pylist())
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    if filters:
        in_filter = filters.value.contains(high % rules.shards, low)
        selected = selected[in_filter]
        high = high[in_filter]
        low = low[in_filter]
    keyed_lines = pa.StructArray.from_arrays(
        [line_numbers[selected].astype(np.int32), high, low],
        fields=list(_KEYED_LINE_TYPE),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[selected], np.arange(len(texts) + 1)), keyed_lines
    )


def _update_filter(shard: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key deletions and insertions to one shard's filter. ``buckets`` is null if the filter overflows."""
    hashes = crossings["low"].to_numpy()
    is_insert = crossings["enters"].to_numpy()
    try:
        if len(stored):
            cuckoo = CuckooFilter(stored["buckets"][0].as_py())
            cuckoo.delete(hashes[~is_insert])
            cuckoo.insert(hashes[is_insert])
        else:
            cuckoo = CuckooFilter.of(hashes)
        buckets = bytes(cuckoo)
    except FilterFullError:
        buckets = None
    return pa.table(
        {"shard": [shard[0].as_py()], "buckets": pa.array([buckets], pa.binary())}
    )


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    shard_filter = FilterShards(stored["buckets"].to_pylist() or [None])
    return keys.select(_KEY_COLUMNS).filter(
        shard_filter.contains(0, keys["low"].to_numpy())
    )


def _row_identity() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(whole_text()).alias("text_hash"),
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index and leave this one usable.

    Documents are counted by ``doc_id``: duplicate rows, and rows that share an ID, count as one
    document. Rows with a null ID are not indexed, because they could never be deleted.
    """

    rules: LineRules
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    filter_bytes: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules = LineRules()) -> "LineIndex":
        """Create an empty index."""
        rules = replace(
            rules, shards=rules.shards or int(spark.conf.get(SHUFFLE_PARTITIONS))
        )
        return cls(
            rules,
            **{
                name: spark.createDataFrame([], schema).limit(0)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by ``save``."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            filter_bytes=settings.pop("filter_bytes"),
            rules=LineRules(**settings),
            **tables,
        )

    def save(self, path: str) -> None:
        """Write a full snapshot of the index to a new directory. A partially written index cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {**asdict(self.rules), "filter_bytes": self.filter_bytes}
        self.counts.sparkSession.createDataFrame([settings]).coalesce(1).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index. Inserts are idempotent."""
        incoming_refs = (
            self._lines(docs.filter("doc_id IS NOT NULL"))
            .select(*_KEY_COLUMNS, "row.doc_id")
            .distinct()
        )
        new_refs = materialize(
            incoming_refs.join(self.references, [*_KEY_COLUMNS, "doc_id"], "left_anti")
        )
        increments = new_refs.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("gain"), F.max("doc_id").alias("largest")
        )
        changes = increments.join(self.counts, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "nvl(n_docs, 0) AS before",
            "nvl(n_docs, 0) + gain AS n_docs",
            "greatest(owner, largest) AS owner",
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown IDs are ignored."""
        deleted_ids = materialize(docs.select(F.col("doc_id").cast("long")).distinct())
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        decrements = (
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .groupBy(*_KEY_COLUMNS)
            .agg(F.count("*").alias("loss"))
        )
        decrements = materialize(decrements)
        # Materialize before aggregating so that Spark can split skewed keys in the join.
        affected_refs = materialize(
            remaining_refs.join(decrements, _KEY_COLUMNS, "left_semi")
        )
        new_counts = affected_refs.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        changes = decrements.join(new_counts, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "nvl(n_docs, 0) + loss AS before",
            "nvl(n_docs, 0) AS n_docs",
            "owner",
        )
        return self._changed(remaining_refs, changes)

    def deduplicate(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_FILTER_BYTES
    ) -> DataFrame:
        """Drop lines with a repeated key from each ``text``, except in the document that owns the key.

        Adds ``n_lines``, the original line count, and ``dropped_lines``, the zero-based numbers of
        the dropped lines. Remaining lines are unchanged and joined by newlines. A null or empty text
        counts as one empty line and is returned as an empty string. Unindexed rows own no keys.
        """
        dropped = (
            self._suspect_lines(docs, broadcast_bytes)
            .join(self._repeated(self.counts), _KEY_COLUMNS)
            .filter("NOT row.doc_id <=> owner")
            .groupBy("row")
            .agg(F.sort_array(F.collect_set("line_no")))
        )
        row_col, dropped_col, lines_col = (
            unique_column_name(docs, name) for name in ("row", "found", "lines")
        )
        joined = docs.withColumn(row_col, _row_identity()).join(
            dropped.toDF(row_col, dropped_col), row_col, "left"
        )
        dropped_indices = F.coalesce(F.col(dropped_col), F.array())
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_indices
        )
        output_columns = {
            "text": F.array_join(
                F.transform(retained_indices, lambda i: F.col(lines_col)[i]), "\n"
            ),
            "n_lines": F.size(lines_col).cast("long"),
            "dropped_lines": dropped_indices,
        }
        return (
            joined.withColumn(lines_col, F.split(whole_text(), "\n"))
            .withColumns(output_columns)
            .drop(row_col, dropped_col, lines_col)
        )

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        lines = apply_arrow_batched(
            partial(_compute_line_keys, self.rules, filters),
            pa.list_(_KEYED_LINE_TYPE),
            whole_text(),
        )
        return docs.select(_row_identity().alias("row"), "text").select(
            "row", F.inline(lines)
        )

    def _suspect_lines(self, docs: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Return the lines that match the filters. Filters too large to broadcast are cogrouped with the distinct keys."""
        if self.filter_bytes <= broadcast_bytes:
            shard_buckets = list(
                map(dict(self.filters.collect()).get, range(self.rules.shards))
            )
            return self._lines(
                docs,
                docs.sparkSession.sparkContext.broadcast(FilterShards(shard_buckets)),
            )
        lines = materialize(self._lines(docs))
        cogrouped = self._by_shard(lines.select(*_KEY_COLUMNS).distinct(), self.filters)
        return lines.join(
            materialize(cogrouped.applyInArrow(_probe_filter, "high long, low long")),
            _KEY_COLUMNS,
            "left_semi",
        )

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_docs") >= self.rules.min_docs)

    def _by_shard(self, keys: DataFrame, filters: DataFrame):
        ship_library(keys.sparkSession)
        sharded = keys.withColumn("shard", F.pmod("high", F.lit(self.rules.shards)))
        return sharded.groupBy("shard").cogroup(filters.groupBy("shard"))

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Return a new index with counts updated from ``before`` to ``n_docs``. Only changed counts are materialized."""
        changes = materialize(changes)
        unchanged = self.counts.join(changes, _KEY_COLUMNS, "left_anti")
        counts = unchanged.unionByName(changes.filter("n_docs > 0").drop("before"))

        def apply_filter_updates(keys: DataFrame, filters: DataFrame) -> DataFrame:
            crossings = keys.select(
                *_KEY_COLUMNS, (F.col("n_docs") >= self.rules.min_docs).alias("enters")
            )
            return self._by_shard(crossings, filters).applyInArrow(
                _update_filter, _TABLE_SCHEMAS["filters"]
            )

        crosses_threshold = (
            f"(before >= {self.rules.min_docs}) <> (n_docs >= {self.rules.min_docs})"
        )
        metrics_expr = F.expr(
            "struct(nvl(sum(length(buckets)), 0) AS bytes, count_if(buckets IS NULL) AS overflowed)"
        )
        filters, metrics = materialize_with_metric(
            apply_filter_updates(changes.filter(crosses_threshold), self.filters),
            metrics_expr,
        )
        if metrics.overflowed:
            overflowed = filters.filter("buckets IS NULL")
            keys = self._repeated(counts).join(
                overflowed,
                F.pmod("high", F.lit(self.rules.shards)) == overflowed.shard,
                "semi",
            )
            rebuilt = filters.filter("buckets IS NOT NULL").union(
                apply_filter_updates(keys, self.filters.limit(0))
            )
            filters, metrics = materialize_with_metric(rebuilt, metrics_expr)
        return LineIndex(self.rules, references, counts, filters, metrics.bytes)


def drop_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Index the documents and ``deduplicate`` them against each other."""
    return LineIndex.empty(docs.sparkSession, rules).insert(docs).deduplicate(docs)
