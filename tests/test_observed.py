"""Tests that DistinctValueObserver returns either all distinct values seen by a job or none. Uses synthetic data."""

import pytest

from tests.comparison import assert_same_rows
from wardhouse.operators.observed import MAX_TRACKED_VALUES, DistinctValueObserver

TEXTS = [
    None,
    "",
    " ",
    "null",
    "Heart",
    "HEART ",
    'a","b',
    "two\r\nlines",
    "\\u0041\\",
    "\x00😀\ufeff",
]


def collect_observed_values(df, *columns):
    observer = DistinctValueObserver(*columns)
    with observer.watch(df) as observed_df:
        assert observed_df.schema == df.schema
        observed_df.write.format("noop").save(mode="overwrite")
    return observer


@pytest.mark.parametrize(
    "pairs", [[(code, label) for code in TEXTS for label in TEXTS], []]
)
def test_take_returns_distinct_values_unchanged_and_only_once(spark, pairs):
    observer = collect_observed_values(
        spark.createDataFrame(pairs * 2, "code string, label string"), "code", "label"
    )
    assert_same_rows(observer.take().collect(), pairs)
    assert observer.take() is None


@pytest.mark.parametrize(
    "distinct",
    [MAX_TRACKED_VALUES, MAX_TRACKED_VALUES + 1, 3 * MAX_TRACKED_VALUES + 1, 20_000],
)
@pytest.mark.parametrize("code", ["id % {}", "least(id, {} - 1)"])
def test_take_returns_none_when_cardinality_exceeds_limit(spark, distinct, code):
    df = spark.range(50_000, numPartitions=4).selectExpr(
        f"string({code.format(distinct)}) AS code"
    )
    values_df = collect_observed_values(df, "code").take()
    if distinct > MAX_TRACKED_VALUES:
        assert values_df is None
    else:
        assert_same_rows(values_df.collect(), df.distinct().collect())


def test_observation_is_skipped_when_column_is_missing(spark):
    assert (
        collect_observed_values(
            spark.range(3).selectExpr("string(id) AS code"), "code", "label"
        ).take()
        is None
    )


def test_failed_job_records_no_values_and_retry_is_not_observed(spark):
    df = spark.range(3).selectExpr("string(id) AS code")
    observer = DistinctValueObserver("code")
    with pytest.raises(OSError), observer.watch(df):
        raise OSError("connection lost")
    with observer.watch(df) as retry_df:
        assert retry_df is df
    assert observer.take() is None
