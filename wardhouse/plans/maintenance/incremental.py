"""Incremental loads for the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import sum_money
from wardhouse.plans.maintenance.line_ledger import claim_new_lines, deduplicate_lines
from wardhouse.plans.schemas import DISCHARGE, LINE_KEY
from wardhouse.plans.star.convert import to_discharges
from wardhouse.sources import folders
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Table

APPENDED_DISCHARGE = Table(
    DISCHARGE.name,
    {**LINE_KEY, "load_run": "int", **DISCHARGE.columns},
    DISCHARGE.partition_by,
)
DISCHARGE_BY_YEAR = Table(DISCHARGE.name, DISCHARGE.columns, ("discharge_year",))


def append_new_lines(raw_df: DataFrame, table: Table, path: str) -> None:
    """Convert, deduplicate and append the raw lines whose key is not yet in the table.

    The cost scales with the size of ``raw_df`` rather than the table; see ``line_ledger``. An
    interrupted append, even one that failed mid-commit, is completed by rerunning it.
    """
    with claim_new_lines(raw_df, table, path) as claim:
        if claim is not None:
            lines = to_discharges(
                claim.rows,
                keep=[name for name in table.columns if name not in DISCHARGE.columns],
            )
            table.append(deduplicate_lines(lines, claim.resent), path)
        elif not folders.exists(raw_df.sparkSession, path):
            table.append(table.empty(raw_df.sparkSession), path)


def append_new_discharges(raw_df: DataFrame, path: str, load_run: int) -> DataFrame:
    """Append the lines not yet stored at ``path``, tagged with ``load_run``, and return the full table."""
    append_new_lines(
        raw_df.withColumn("load_run", F.lit(load_run).cast("int")),
        APPENDED_DISCHARGE,
        path,
    )
    return APPENDED_DISCHARGE.read(raw_df.sparkSession, path)


def reload_late_years(facts: DataFrame, late_facts: DataFrame, path: str) -> DataFrame:
    """Overwrite each year partition at ``path`` that occurs in ``late_facts`` with its rows from ``facts``.

    ``facts`` is the complete source, including late-arriving rows, so the reload is idempotent.
    Other partitions are not modified, and a null year is its own partition. Returns each stored
    year's row counts before and after, its total charges, and whether it was rewritten.
    """
    spark = facts.sparkSession
    late_years = materialize(
        late_facts.selectExpr("discharge_year AS late_year").distinct()
    )
    existing_facts = (
        DISCHARGE_BY_YEAR.read(spark, path)
        if folders.exists(spark, path)
        else facts.limit(0)
    )
    counts_before = materialize(
        existing_facts.groupBy("discharge_year").agg(F.expr("count(*) AS rows_before"))
    )

    affected_facts = facts.join(
        late_years, F.expr("discharge_year <=> late_year"), "left_semi"
    )
    return (
        DISCHARGE_BY_YEAR.replace_partitions(affected_facts, path)
        .groupBy("discharge_year")
        .agg(F.expr("count(*) AS rows_after"), sum_money("total_charges"))
        .join(
            counts_before.toDF("earlier_year", "rows_before"),
            F.expr("discharge_year <=> earlier_year"),
            "left",
        )
        .join(
            late_years.selectExpr("*", "true AS rewritten"),
            F.expr("discharge_year <=> late_year"),
            "left",
        )
        .select(
            "discharge_year", "rows_before", "rows_after", "total_charges", "rewritten"
        )
        .fillna({"rows_before": 0, "rewritten": False})
    )
