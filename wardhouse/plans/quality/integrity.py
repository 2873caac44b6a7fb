"""Integrity checks on the star schema's join keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.geo import has_valid_coordinates
from wardhouse.functions.money import to_cents
from wardhouse.operators.profiling import most_frequent_value
from wardhouse.plans.schemas import APR_MDC_CODE, MEDICAL_FACILITY
from wardhouse.plans.star.convert import mdc_labels
from wardhouse.plans.star.dimensions import (
    drg_dimension,
    facility_dimension,
    mdc_dimension,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Table

ZIP_CODE_PATTERN = r"\A[0-9]{5}(?:-[0-9]{4})?\z"

CANONICAL_MDC_CODE = Table(
    "canonical_mdc_code",
    {**APR_MDC_CODE.columns, "label_count": "bigint", "discharge_count": "bigint"},
)


def orphan_keys(
    facts: DataFrame, facilities: DataFrame, drg_codes: DataFrame
) -> DataFrame:
    """Return facility IDs and DRG codes missing from their dimension, including nulls, with the affected charges."""
    join_keys = ["key_column", "key_value"]
    dimension_keys = facilities.selectExpr("'facility_id'", "id").union(
        drg_codes.selectExpr("'apr_drg_code'", "code")
    )
    # Use an outer join: Spark may push an anti join below the aggregation, which would shuffle every fact row.
    return (
        facts.select(
            "facility_id", "apr_drg_code", to_cents("total_charges").alias("cents")
        )
        .unpivot("cents", ["facility_id", "apr_drg_code"], *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS discharge_count"),
            F.expr("sum(cents) / 100 AS total_charges"),
        )
        .join(
            dimension_keys.toDF(*join_keys)
            .distinct()
            .withColumn("listed", F.lit(True)),
            join_keys,
            "left",
        )
        .filter("listed IS NULL")
        .drop("listed")
    )


def reconcile_star(
    facts: DataFrame, facilities: DataFrame, drg_codes: DataFrame, mdc_codes: DataFrame
) -> DataFrame:
    """Report dropped facts, fan-out and total charges for an inner join to no dimension, each one, and all three.

    Instead of running the row-level joins, each group of facts is weighted by its dimension match count.
    """
    dimensions = {
        "facility": facility_dimension(facilities),
        "drg": drg_dimension(drg_codes),
        "mdc": mdc_dimension(mdc_codes),
    }
    fact_groups = facts.groupBy(
        *[dimension.fact_key for dimension in dimensions.values()]
    ).agg(F.expr("count(*) AS facts"), F.sum(to_cents("total_charges")).alias("cents"))
    lookups = [
        dimension.per_key().selectExpr(dimension.fact_key, f"listings AS {name}")
        for name, dimension in dimensions.items()
    ]
    for lookup in run_concurrently(
        facts.sparkSession, [partial(materialize, lookup) for lookup in lookups]
    ):
        join_key, name = lookup.columns
        fact_groups = fact_groups.join(lookup, join_key, "left").fillna({name: 0})

    match_counts = {
        "none": "1",
        **{name: name for name in dimensions},
        "all": " * ".join(dimensions),
    }
    join_metrics = [f"""struct(
            '{name}' AS joined_to,
            nvl(sum(facts) FILTER (WHERE {matches} = 0), 0) AS dropped_facts,
            nvl(sum(facts) FILTER (WHERE {matches} > 1), 0) AS multiplied_facts,
            nvl(sum(facts * {matches}), 0) AS joined_rows,
            sum(cents * {matches}) FILTER (WHERE {matches} > 0) / 100 AS joined_charges
        )""" for name, matches in match_counts.items()]
    return fact_groups.selectExpr(
        f"array({', '.join(join_metrics)}) AS effects"
    ).selectExpr("inline(effects)")


def drg_mdc_mismatches(facts: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """Return the (DRG, MDC) pairs in the facts where the reference table maps that DRG only to other MDCs."""
    join_keys = ["apr_drg_code", "apr_mdc_code"]
    valid_pairs = (
        drg_codes.select("code", "mdc_code").toDF(*join_keys).dropna().distinct()
    )
    expected_mdcs = valid_pairs.groupBy("apr_drg_code").agg(
        F.expr("min(apr_mdc_code) AS book_mdc_code")
    )
    return (
        facts.filter("apr_mdc_code IS NOT NULL")
        .join(valid_pairs, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS discharge_count"),
            F.expr("count(DISTINCT facility_id) AS facility_count"),
        )
        .join(expected_mdcs, "apr_drg_code")
        .select(*join_keys, "book_mdc_code", "discharge_count", "facility_count")
    )


def get_most_frequent_mdc_labels(raw: DataFrame) -> DataFrame:
    """Build an MDC dimension with only the most frequent label per code, to prevent join fan-out."""
    return (
        mdc_labels(raw)
        .filter("code IS NOT NULL")
        .groupBy("code", F.col("description").alias("value"))
        .agg(F.expr("count(*) AS frequency"))
        .groupBy("code")
        .agg(
            most_frequent_value().alias("description"),
            F.expr("count(value) AS label_count"),
            F.expr("sum(frequency) AS discharge_count"),
        )
    )


def canonical_mdc_codes(root: str) -> PublishedTable:
    """Return the dimension table that ``canonical_mdc_labels`` maintains under ``root``."""
    return PublishedTable(CANONICAL_MDC_CODE, f"{root}/{CANONICAL_MDC_CODE.name}")


def canonical_mdc_labels(raw: DataFrame, root: str) -> DataFrame:
    """Publish the result of ``get_most_frequent_mdc_labels`` as the MDC dimension of the lake at ``root``."""
    return canonical_mdc_codes(root).publish(get_most_frequent_mdc_labels(raw))


def check_facilities(facilities: DataFrame) -> DataFrame:
    """Return facility IDs that are null or duplicated, or have invalid coordinates or a malformed ZIP code."""
    count = F.col("count")
    has_valid_location = has_valid_coordinates("latitude", "longitude")
    has_valid_zip = F.col("zip_code").rlike(ZIP_CODE_PATTERN)
    return (
        facilities.groupBy(*MEDICAL_FACILITY.columns)
        .count()
        .groupBy("id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS version_count"),
            F.sum(F.when(has_valid_location, 0).otherwise(count)).alias(
                "unlocated_rows"
            ),
            F.sum(F.when(has_valid_zip, 0).otherwise(count)).alias("bad_zip_rows"),
        )
        .filter("id IS NULL OR row_count > 1 OR unlocated_rows > 0 OR bad_zip_rows > 0")
    )
