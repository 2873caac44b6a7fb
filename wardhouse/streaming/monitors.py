"""Streaming jobs that keep reports up to date. Each publishes a new version after every micro-batch.

Their state grows with the number of days, facilities and codes, never with the number of discharges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.operators.ranking import first_per_group
from wardhouse.plans.reports.headline import facility_costs, site_costs, zip_code_costs
from wardhouse.plans.schemas import RAW_DISCHARGES
from wardhouse.plans.star import rules
from wardhouse.plans.star.convert import to_discharges
from wardhouse.session import ROCKSDB_STATE_STORE_SETTINGS
from wardhouse.sources.bucketed import DEFAULT_BUCKETS, BucketedTable
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.tables import Table
from wardhouse.streaming.feed import Feed

_VIOLATION_RULES = {
    "bad_charges": rules.CHARGES_RULE,
    "bad_costs": rules.COSTS_RULE,
    "bad_drg_codes": rules.DRG_RULE,
    "bad_mdc_codes": rules.MDC_RULE,
}

DAILY_CHECKS = Table(
    "daily_checks",
    {
        "export_day": "date",
        **dict.fromkeys(
            ["row_count", *_VIOLATION_RULES, "earlier_year_rows"], "bigint"
        ),
        "passed": "boolean",
    },
)
ZIP_CODE_COSTS = Table(
    "zip_code_costs",
    {
        "zip_code": "string",
        "number_of_facilities": "bigint",
        "zip_code_total_costs": "double",
    },
)
_SITE_COSTS = Table(
    "site_costs",
    {
        "zip_code": "string",
        "facility_id": "string",
        "discharge_count": "bigint",
        "cents": "double",
    },
)
PREVALENT_DRG = Table(
    "prevalent_drg",
    {
        "facility_id": "string",
        "apr_drg_code": "string",
        "discharge_count": "bigint",
        "facility_discharges": "bigint",
        "last_exported_at": "timestamp_ntz",
    },
)


def zip_code_totals(target: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Return the table maintained by ``stream_zip_code_costs``."""
    return BucketedTable(ZIP_CODE_COSTS, target, "zip_code", buckets)


def prevalent_drgs(target: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Return the table maintained by ``stream_prevalent_drg``."""
    return BucketedTable(PREVALENT_DRG, target, "facility_id", buckets)


def _read_discharge_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    return to_discharges(feed.read(spark, RAW_DISCHARGES), keep=["exported_at"])


def stream_daily_checks(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Publish ``DAILY_CHECKS``: counts of rule violations and rows from earlier years, per export day."""
    report = (
        _read_discharge_stream(spark, feed)
        .groupBy(F.expr("date(exported_at) AS export_day"))
        .agg(
            F.expr("count(*) AS row_count"),
            *[
                F.count_if(rule.broken()).alias(name)
                for name, rule in _VIOLATION_RULES.items()
            ],
            F.expr("count_if(discharge_year < year(exported_at)) AS earlier_year_rows"),
        )
        .selectExpr("*", f"{' + '.join(_VIOLATION_RULES)} = 0 AS passed")
    )

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        PublishedTable(DAILY_CHECKS, target).publish(batch_df.hint("rebalance"))

    return feed.start(
        spark, report.writeStream.outputMode("complete").foreachBatch(publish_batch)
    )


def stream_zip_code_costs(
    spark: SparkSession, feed: Feed, target: str, facilities: DataFrame
) -> StreamingQuery:
    """Maintain ``zip_code_totals``: running total costs per ZIP code, using a static facility dimension.

    The state holds one total per facility. Updated totals are upserted into a facility-level table
    bucketed by ZIP code, and exact ZIP code totals are recomputed for the affected buckets only.
    """
    site_costs_table = BucketedTable(
        _SITE_COSTS, f"{target}/sites", "zip_code", feed.buckets
    )

    def upsert_site_costs(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return first_per_group(
            existing.unionByName(updates),
            ["zip_code", "facility_id"],
            [F.desc("discharge_count")],
        )

    def upsert_zip_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates, existing.zip_code.eqNullSafe(updates.zip_code), "left_anti"
        ).unionByName(updates)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # State is committed only once the batch is fully consumed, which a join does not guarantee.
        batch_df.persist().count()
        try:
            affected_sites = site_costs_table.merge(
                site_costs(batch_df, facilities), upsert_site_costs
            )
        finally:
            batch_df.unpersist()
        zip_code_totals(target, feed.buckets).merge(
            zip_code_costs(affected_sites), upsert_zip_totals
        )

    facility_totals = facility_costs(_read_discharge_stream(spark, feed))
    return feed.start(
        spark,
        facility_totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )


def stream_prevalent_drg(
    spark: SparkSession, feed: Feed, target: str
) -> StreamingQuery:
    """Maintain ``prevalent_drgs``: each facility's most frequent DRG so far, breaking ties by lowest code.

    Counts only increase, so the new top DRG is either the previous one or a code whose count just changed.
    Only updated counts are emitted from the state store, and merging them is idempotent. The state uses
    RocksDB because one count per facility and code is too much for a task to keep its partition on the heap.
    """
    group_keys = ["facility_id", "apr_drg_code"]
    counts = (
        _read_discharge_stream(spark, feed)
        .dropna(subset=group_keys)
        .groupingSets([group_keys, ["facility_id"]], *group_keys)
        .agg(
            F.expr("count(*) AS discharge_count"),
            F.expr("max(exported_at) AS last_exported_at"),
        )
    )

    def select_top_drgs(existing: DataFrame, updates: DataFrame) -> DataFrame:
        drg_filter = "FILTER (WHERE apr_drg_code IS NOT NULL)"
        return (
            existing.unionByName(updates)
            .groupBy("facility_id")
            .agg(
                F.expr(
                    f"min_by(apr_drg_code, struct(-discharge_count, apr_drg_code)) {drg_filter} AS apr_drg_code"
                ),
                F.expr(f"max(discharge_count) {drg_filter} AS discharge_count"),
                F.expr("max(facility_discharges) AS facility_discharges"),
                F.expr("max(last_exported_at) AS last_exported_at"),
            )
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # The subtotal row (null DRG code) holds the facility total, which is always its maximum count.
        candidates = batch_df.selectExpr("*", "discharge_count AS facility_discharges")
        prevalent_drgs(target, feed.buckets).merge(candidates, select_top_drgs)

    return feed.start(
        spark,
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        ROCKSDB_STATE_STORE_SETTINGS,
    )
