"""Tests for the relational operators against plain Python reference results."""

import math
import random
from bisect import bisect_left
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wardhouse.operators import checks, quantiles
from wardhouse.operators.joins import Dimension, as_of_join, join_dimension
from wardhouse.operators.ranking import top_k, top_n_per_group
from wardhouse.operators.reshape import columnar_json_to_rows, zip_columns_to_rows
from wardhouse.operators.sorting import sort_and_rank


def test_join_dimension_drops_unmatched_keys_and_fans_out_duplicate_keys(spark):
    facts_df = spark.createDataFrame([("7",), ("007",), (None,), ("8",)], "site string")
    dimension_df = spark.createDataFrame(
        [("7", "b"), ("7", "a"), (None, "c"), ("8", None)], "id string, name string"
    )
    dimension = Dimension(dimension_df, "id", "site", {"site_name": "name"})
    assert_same_rows(
        join_dimension(facts_df, dimension).collect(),
        [("7", "a"), ("7", "b"), ("8", None)],
    )
    labelled = dimension.label(facts_df, "site_name").collect()
    assert_same_rows(labelled, [("7", "a"), ("007", None), (None, None), ("8", None)])


def test_rankings_break_ties_by_sort_order(spark):
    counts = [("x", "b", 5), ("x", "a", 5), ("x", "c", 1), (None, "d", 2)]
    df = spark.createDataFrame(counts, "site string, code string, cases int")
    order_by = [F.desc("cases"), "code"]
    assert [row.code for row in top_k(df, order_by, 3).collect()] == ["a", "b", "d"]
    top_n_df = top_n_per_group(df, ["site"], order_by, 2)
    assert_same_rows(
        top_n_df.select("code", "place").collect(), [("a", 1), ("b", 2), ("d", 1)]
    )


def test_missing_index_misaligns_values_only_when_zipping_by_position(spark):
    bodies = [
        '{"k":{"0":1,"2":956,"10":38},"d":{"0":"a","10":"c"}}',
        '{"k":{"5":1.50}}',
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(bodies)), "number int, body string"
    )
    field_mapping = {"code": "k", "label": "d"}
    expected_by_index = [
        (0, 0, "1", "a"),
        (0, 2, "956", None),
        (0, 10, "38", "c"),
        (1, 5, "1.50", None),
    ]
    assert_same_rows(
        columnar_json_to_rows(documents_df, field_mapping).collect(), expected_by_index
    )
    expected_by_position = [(0, 0, "1", "a"), (0, 1, "956", "c"), (0, 2, "38", None)]
    assert_same_rows(
        zip_columns_to_rows(documents_df, field_mapping).collect(), expected_by_position
    )


def skewed_numbers(spark, keys):
    """Return a DataFrame skewed towards one key and one value, along with each group's sorted values."""
    rng = random.Random(1)
    values = [
        0.0,
        -1e300,
        1e300,
        *[100.0] * 400,
        *[float(round(rng.gauss(500, 300))) for _ in range(2000)],
    ]
    rows = [(rng.choice(["hot", *keys]), value) for value in values] + [("single", 5.0)]
    values_by_key = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key in [*keys, "single"]
    }
    return spark.createDataFrame(rows, "key string, value double"), values_by_key


def test_rank_ranges_match_sorted_list(spark, many_partitions):
    df, values_by_key = skewed_numbers(spark, ["hot", "cold", None])
    ranked_df = quantiles.with_rank_ranges(
        quantiles.histogram(df, ["key"], "value"), ["key"], "value"
    )
    assert_same_rows(
        ranked_df.select(
            "key", "value", "first_place", "last_place", "group_size"
        ).collect(),
        [
            (
                key,
                value,
                values.index(value) + 1,
                values.index(value) + values.count(value),
                len(values),
            )
            for key, values in values_by_key.items()
            for value in set(values)
        ],
    )


def test_percentiles_match_sorted_list(spark, many_partitions):
    df, values_by_key = skewed_numbers(spark, ["hot", "cold"])
    percentiles = [1, 20, 50, 51, 90, 100]
    target_ranks = [
        quantiles.percentile_rank_expr(percentile) for percentile in percentiles
    ]
    ranked_df = quantiles.rank_values_near_targets(df, ["key"], "value", target_ranks)
    assert_same_rows(
        ranked_df.groupBy("key")
        .agg(*[quantiles.value_at_rank("value", rank) for rank in target_ranks])
        .collect(),
        [
            (
                key,
                *[
                    values[math.ceil(len(values) * percentile / 100) - 1]
                    for percentile in percentiles
                ],
            )
            for key, values in values_by_key.items()
        ],
    )


def test_sort_and_rank_sorts_globally_and_splits_skewed_values(spark, many_partitions):
    rng = random.Random(10)
    numbers = [
        *[float(rng.randrange(-300, 300)) for _ in range(1500)],
        *[7.0] * 2500,
        *[None] * 1500,
        0.0,
        -0.0,
    ]
    numbers += [1e19, 1e300, -1e19, *[2e19] * 300]
    rng.shuffle(numbers)
    df = spark.createDataFrame(list(enumerate(numbers)), "line int, number double")
    ranked = sort_and_rank(df, F.col("number"), "rank", rows_per_task=1)
    ranked = ranked.withColumn("task", F.spark_partition_id()).collect()

    sorted_non_null = sorted(number for number in numbers if number is not None)
    expected = [
        (number, bisect_left(sorted_non_null, number) + 1) for number in sorted_non_null
    ] + [(None, None)] * 1500
    assert [(row.number, row.rank) for row in ranked] == expected
    assert sorted(row.line for row in ranked) == list(range(len(numbers)))
    assert max(Counter(row.task for row in ranked).values()) < len(numbers) / 4


def test_as_of_join_matches_brute_force_search(spark, many_partitions):
    rng = random.Random(2)

    def make_timestamped_rows(count):
        keys = rng.choices(["hot", "hot", "hot", "a", None], k=count)
        return [
            (key, datetime(1969, 9, 1) + timedelta(hours=60 * rng.randrange(90)), n)
            for n, key in enumerate(keys)
        ]

    def get_latest_change_time(key, time):
        return max(
            (
                changed_at
                for change_key, changed_at, _ in changes
                if key is not None and change_key == key and changed_at <= time
            ),
            default=None,
        )

    events = make_timestamped_rows(400)
    changes = make_timestamped_rows(30) * 2
    schema = "key string, time timestamp_ntz, number int"
    joined_df = as_of_join(
        spark.createDataFrame(events, schema),
        spark.createDataFrame(changes, schema),
        "key",
        "time",
    )
    assert_same_rows(
        joined_df.collect(),
        [
            (key, time, number, get_latest_change_time(key, time))
            for key, time, number in events
        ],
    )


@pytest.mark.parametrize(
    ("rule", "kind", "values", "passed"),
    [
        (checks.check_row_count(2), "string", ["a", None], True),
        (checks.check_row_count(2), "string", ["a"], False),
        (checks.check_length("value", 3), "string", ["001", None], True),
        (checks.check_length("value", 3), "string", ["001", "1234"], False),
        (checks.check_length("value", 3), "string", [None], False),
        (checks.check_range("value", 0, 15), "double", [0.0, 15.0, None], True),
        (checks.check_range("value", 0, 15), "double", [-0.01, 1.0], False),
        (checks.check_range("value", 0, 15), "double", [15.01], False),
        (checks.check_range("value", 0, 15), "double", [1.0, math.nan], False),
        (checks.check_range("value", 0, 15), "double", [], False),
    ],
)
def test_run_checks_reports_pass_or_fail(spark, rule, kind, values, passed):
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    assert [
        result.passed
        for result in checks.run_checks({"t": df}, {"t": [rule]}).collect()
    ] == [passed]


def test_require_passed_reports_every_failed_rule(spark):
    rules = [
        checks.check_row_count(9),
        checks.check_range("id", 0, 2),
        checks.check_range("id", 1, 2),
    ]
    results = checks.log_report(checks.run_checks({"t": spark.range(3)}, {"t": rules}))
    with pytest.raises(
        checks.ChecksFailed, match=r"(?s)2 of 3 rules failed.*row_count.*range"
    ):
        checks.require_passed(results)
    checks.require_passed([result for result in results if result.passed])
