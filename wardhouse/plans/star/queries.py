"""Entry points that validate the star schema and build its wide table from a lake directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.checks import LENGTH, RANGE, ROW_COUNT, Rule, run_checks
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import STAR_TABLES
from wardhouse.plans.star.rules import CODE_TABLE_SUITE, DISCHARGE_SUITE, STAR_SUITE
from wardhouse.plans.star.wide import WIDE_DISCHARGE, publish_wide_table
from wardhouse.sources.scratch import new_scratch_path


def _check_stored_tables(lake: Lake, suite: Mapping[str, Sequence[Rule]]) -> DataFrame:
    tables = {table.name: table for table in STAR_TABLES if table.name in suite}
    return run_checks(dict(zip(tables, lake.stored(*tables.values()))), suite)


def _filter_rules_by_type(check_type: str) -> dict[str, list[Rule]]:
    rules_by_table = {
        name: [rule for rule in rules if rule.check == check_type]
        for name, rules in STAR_SUITE.items()
    }
    return {name: rules for name, rules in rules_by_table.items() if rules}


def check_code_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check the row counts and code widths of the stored DRG and MDC dimensions."""
    return _check_stored_tables(Lake(spark, lake_dir), CODE_TABLE_SUITE)


def check_discharge_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check the amounts and code widths of the stored fact table."""
    return _check_stored_tables(Lake(spark, lake_dir), DISCHARGE_SUITE)


def check_all_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check the stored star schema tables against all nine rules."""
    return _check_stored_tables(Lake(spark, lake_dir), STAR_SUITE)


def check_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check only that the DRG and MDC dimensions have the expected row counts."""
    return _check_stored_tables(Lake(spark, lake_dir), _filter_rules_by_type(ROW_COUNT))


def check_code_widths(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check only that every code column has the fixed width that the joins depend on."""
    return _check_stored_tables(Lake(spark, lake_dir), _filter_rules_by_type(LENGTH))


def check_amounts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check only that charges and costs are within the expected range."""
    return _check_stored_tables(Lake(spark, lake_dir), _filter_rules_by_type(RANGE))


def star_join(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the denormalized discharge table and register it and the star schema tables as temp views."""
    star_dfs = Lake(spark, lake_dir).stored(*STAR_TABLES)
    return publish_wide_table(*star_dfs, new_scratch_path(spark, WIDE_DISCHARGE.name))
