"""Tests for skewed joins, where one facility accounts for a large share of the fact rows."""

from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.lakes import create_dataframe
from wardhouse.operators import joins
from wardhouse.plans.schemas import MEDICAL_FACILITY
from wardhouse.plans.star.dimensions import facility_dimension


def test_star_join_distributes_hot_key_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "FACTS_PER_LOT", 50, raising=False)
    facts = list(enumerate(["busy"] * 3000 + ["quiet", "unknown"] + [None] * 100))
    facilities = [
        {"id": "busy", "name": "a"},
        {"id": "busy", "name": "b"},
        {"id": "quiet", "name": "c"},
        {"name": "d"},
    ]
    joined_df = joins.star_join(
        spark.createDataFrame(facts, "line_no long, facility_id string"),
        [facility_dimension(create_dataframe(spark, MEDICAL_FACILITY, facilities))],
    )
    rows = joined_df.select(
        "line_no", "facility_name", F.spark_partition_id().alias("task")
    ).collect()
    expected = [
        (line_no, facility["name"])
        for line_no, key in facts
        for facility in facilities
        if key and facility.get("id") == key
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
