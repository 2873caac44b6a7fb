"""Tests for the physical plan properties that the jobs need to scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from wardhouse.commands import QUERIES
from wardhouse.operators.joins import Dimension, as_of_join, join_dimension
from wardhouse.operators.quantiles import histogram, with_rank_ranges
from wardhouse.plans.exploration.extracts import severe_discharges
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import DISCHARGE


@pytest.fixture
def plan(spark, small_lake, capsys):
    """Provide a function that returns the formatted physical plan of a named query."""

    def explain(query_name):
        result_df = QUERIES[query_name](spark, small_lake)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_raw_columns(plan):
    read_schemas = set(re.findall(r"ReadSchema: (.*)", plan("cost_concentration")))
    assert read_schemas == {"struct<discharge_year:string,total_costs:string>"}


def test_filtered_amount_is_parsed_once(plan):
    assert plan("approx_cost_quantiles").count("RLIKE(total_costs") == 1


def test_facility_filter_is_pushed_down_to_scan(plan):
    assert "EqualTo(facility_id,1186)" in plan("facility_extract")


@pytest.mark.parametrize(
    "name", ["facility_preview", "top_zip_codes_by_cost", "highest_charges"]
)
def test_top_k_report_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_facts_are_aggregated_before_join(plan):
    plan_text = plan("orphan_keys")
    assert plan_text.index("Join") < plan_text.index("HashAggregate")


def test_top_n_per_facility_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        r"dense_rank\(.*\), 3, Partial", plan("costliest_discharges_per_facility")
    )


@pytest.mark.parametrize(
    "name", ["edition_entries", "edition_entries_by_position", "edition_codes"]
)
def test_json_documents_are_parsed_once_and_exploded_without_shuffle(plan, name):
    plan_text = plan(name)
    assert "Exchange" not in plan_text and plan_text.count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "case_mix_index",
        "diff_code_books",
        "zip_costs_as_of",
        "nearest_hospital",
        "match_unknown_facilities",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["reconcile_star", "case_mix_index", "stay_versus_expected"]
)
def test_small_lookups_are_broadcast_regardless_of_raw_table_size(
    spark, medium_lake, configure, capsys, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "40k"})
    QUERIES[name](spark, medium_lake).explain()
    plan_text = capsys.readouterr().out
    assert "BuildRight" in plan_text and "SortMergeJoin" not in plan_text


def test_severity_filter_prunes_partitions(spark, small_lake, tmp_path):
    stored_df = DISCHARGE.replace(
        Lake(spark, small_lake).discharges, DISCHARGE.under(str(tmp_path))
    )
    expected_count = stored_df.where("apr_severity_of_illness_code = 4").count()
    other_partition_files = [
        file
        for file in tmp_path.rglob("part-*.parquet")
        if not file.parent.name.endswith("=4")
    ]
    # Corrupt the other partitions so that the read fails unless they are pruned.
    for file in other_partition_files:
        file.write_text("not Parquet")
    assert (
        other_partition_files
        and len(severe_discharges(spark, str(tmp_path)).collect()) == expected_count > 0
    )


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_ranking_distributes_large_group_across_partitions(spark, many_partitions):
    ranked_df = with_rank_ranges(histogram(spark.range(20_000), [], "id"), [], "id")
    assert largest_task_share(ranked_df.where("first_place = id + 1")) < 0.25


@pytest.mark.parametrize("spacing", ["1 HOUR", "10 MILLISECONDS"])
def test_as_of_join_distributes_hot_key_across_partitions(
    spark, many_partitions, spacing
):
    time_expr = f"TIMESTAMP_NTZ '2010-01-01' + id * INTERVAL {spacing} AS time"
    events_df, changes_df = (
        spark.range(0, 40_000, step, 2).selectExpr("'hot' AS key", time_expr)
        for step in (1, 100)
    )
    assert (
        largest_task_share(
            as_of_join(events_df, changes_df, "key", "time").where("as_of <= time")
        )
        < 0.25
    )


def test_skew_join_is_used_when_dimension_is_too_large_to_broadcast(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS site", "xxhash64(id) AS amount"
    )
    joined_df = join_dimension(
        facts_df, Dimension(spark.range(30_000), "id", "site", {})
    )
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
