"""A ledger of the export lines stored in a table, so appends can skip them without scanning the table.

Line keys are stored as bitmaps: one long covers a block of 64 consecutive lines in a batch. The
ledger lives in the table's directory and is partitioned by batch range, so an append reads only the
partitions for its incoming batches. Lines are recorded as pending before the write and confirmed
after it. The table itself is only checked for lines that an earlier append left pending.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.ranking import deduplicate_by_key
from wardhouse.plans.schemas import LINE_KEY
from wardhouse.sources import folders
from wardhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from wardhouse.sources.tables import Table, is_write_complete

LEDGER_FOLDER = "_ledger"
BATCHES_PER_RANGE = 2048
SHELVES = 1024
MAX_BROADCAST_BATCHES = 500_000

_LEDGER = Table(
    "ledger",
    {
        "batch_id": "bigint",
        "block": "bigint",
        "lines": "bigint",
        "confirmed": "boolean",
        "shelf": "int",
    },
    ("shelf",),
)
_BLOCK = ["batch_id", "block"]
_BLOCK_AND_BIT = (
    "shiftright(line_no, 6) AS block",
    "shiftleft(1L, int(line_no & 63)) AS bit",
)
_SHELF = f"int(pmod(batch_id DIV {BATCHES_PER_RANGE}, {SHELVES}))"


class BatchesWithDuplicates(NamedTuple):
    """The ``batch_id`` of each batch that may contain duplicate lines, and an upper bound on the batch count."""

    batches: DataFrame
    at_most: int


class NewLines(NamedTuple):
    """Raw rows not yet stored in a table, and the batches among them that may contain duplicates."""

    rows: DataFrame
    resent: BatchesWithDuplicates


def aggregate_line_blocks(df: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate rows by batch and block. ``crowded`` flags duplicates: the block has more rows than set bits."""
    has_duplicates = F.expr("count(*) > nvl(bit_count(bit_or(bit)), 0) AS crowded")
    return (
        df.selectExpr("*", *_BLOCK_AND_BIT)
        .groupBy(*_BLOCK)
        .agg(has_duplicates, *aggregations)
    )


def _build_bitmaps(df: DataFrame) -> DataFrame:
    return aggregate_line_blocks(df.select(*LINE_KEY), F.bit_or("bit").alias("lines"))


def _find_batches_with_duplicates(bitmaps: DataFrame) -> BatchesWithDuplicates:
    return BatchesWithDuplicates(
        *materialize_with_metric(
            bitmaps.filter("crowded").select("batch_id").distinct(), F.count("*")
        )
    )


def deduplicate_lines(
    lines: DataFrame, batches_with_duplicates: BatchesWithDuplicates | None = None
) -> DataFrame:
    """Deduplicate by line key, shuffling only the batches that contain duplicates.

    These batches are found by scanning the keys, unless the caller supplies ``batches_with_duplicates``.
    Falls back to a full shuffle if there are too many to broadcast.
    """
    batches, max_batch_count = batches_with_duplicates or _find_batches_with_duplicates(
        _build_bitmaps(lines)
    )
    if max_batch_count > MAX_BROADCAST_BATCHES:
        return deduplicate_by_key(lines, list(LINE_KEY))
    # The alias hides the lookup's own ``batch_id``, which would otherwise shadow the one in ``lines``.
    batch_ids = F.broadcast(batches.selectExpr("batch_id AS resent_id").alias("resent"))
    # Unlike a join, a filter is pushed down below the conversions, so no line is converted in both branches.
    needs_dedup = batch_ids.filter(
        F.col("resent_id").eqNullSafe(F.col("batch_id").outer())
    ).exists()
    return lines.filter(~needs_dedup).unionByName(
        deduplicate_by_key(lines.filter(needs_dedup), list(LINE_KEY))
    )


def _append_to_ledger(bitmaps: DataFrame, ledger_path: str, confirmed: bool) -> None:
    entries = bitmaps.selectExpr("*", f"{confirmed} AS confirmed", f"{_SHELF} AS shelf")
    _LEDGER.append(entries.hint("rebalance", "shelf"), ledger_path)


def _entries(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the ledger entries, backfilling them first if the table was written without a ledger."""
    ledger_path = f"{path}/{LEDGER_FOLDER}"
    if not folders.exists(spark, path):
        return _LEDGER.empty(spark)
    if not is_write_complete(spark, ledger_path):
        _append_to_ledger(
            _build_bitmaps(table.read(spark, path)), ledger_path, confirmed=True
        )
    return _LEDGER.read(spark, ledger_path)


@contextmanager
def claim_new_lines(
    raw: DataFrame, table: Table, path: str
) -> Iterator[NewLines | None]:
    """Yield the lines not yet in the table, or ``None``, and confirm them as stored on successful exit.

    A single scan of ``raw`` identifies both the new lines and the batches with duplicates.
    """
    spark = raw.sparkSession
    ledger_path = f"{path}/{LEDGER_FOLDER}"
    with scratch_scope(spark):
        incoming_bitmaps, partition_ids = materialize_with_metric(
            _build_bitmaps(raw), F.expr(f"collect_set({_SHELF})")
        )
        ledger_bitmaps = (
            _entries(spark, table, path)
            .filter(F.col("shelf").isin(*partition_ids))
            .join(incoming_bitmaps, _BLOCK, "left_semi")
            .groupBy(*_BLOCK)
            .agg(
                F.expr("bit_or(if(confirmed, lines, 0)) AS held"),
                F.expr("bit_or(lines) AS announced"),
            )
        )
        diff = incoming_bitmaps.join(ledger_bitmaps, _BLOCK, "left").withColumns(
            {
                "lines": F.expr("lines & ~nvl(held, 0)"),
                "held": F.expr("lines & nvl(held, 0)"),
            }
        )
        unconfirmed_batch_id = "if(lines <> 0, batch_id, NULL)"
        summary = F.expr(
            f"struct(min({unconfirmed_batch_id}), max({unconfirmed_batch_id}), any(lines & announced <> 0))"
        )
        diff, (min_batch_id, max_batch_id, has_pending_lines) = materialize_with_metric(
            diff, summary
        )
        if min_batch_id is None:
            yield None
            return

        unconfirmed = diff.filter("lines <> 0")
        in_batch_range = F.col("batch_id").between(min_batch_id, max_batch_id)
        existing = diff.filter(in_batch_range).select(*_BLOCK, "held")
        if has_pending_lines:
            table_bitmaps = _build_bitmaps(
                table.read(spark, path).filter(in_batch_range)
            )
            existing = existing.join(table_bitmaps, _BLOCK, "left").selectExpr(
                *_BLOCK, "held | nvl(lines, 0) AS held"
            )
        # Most lines are new, so the existing ones can usually be broadcast, which avoids shuffling the raw rows.
        existing = materialize(existing.filter("held <> 0"))
        _append_to_ledger(unconfirmed, ledger_path, confirmed=False)
        joined = (
            raw.filter(in_batch_range)
            .selectExpr("*", *_BLOCK_AND_BIT)
            .join(existing, _BLOCK, "left")
        )
        yield NewLines(
            joined.filter("bit & nvl(held, 0) = 0"),
            _find_batches_with_duplicates(unconfirmed),
        )
        _append_to_ledger(unconfirmed, ledger_path, confirmed=True)
