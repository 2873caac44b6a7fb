"""Test that each query with a reference DuckDB statement returns the same rows as that statement."""

from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql
from wardhouse import plans
from wardhouse.commands import QUERIES
from wardhouse.plans.sql import load_statement
from wardhouse.session import run_concurrently

STATEMENTS = sorted(
    f"{path.parent.name}/{path.stem}"
    for path in Path(plans.__file__).parent.glob("*/*.sql")
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name, small_lake, odd_lake, empty_lake):
    def assert_query_matches(lake_dir):
        assert_matches_sql(
            QUERIES[name.split("/")[1]](spark, lake_dir), load_statement(name), lake_dir
        )

    run_concurrently(
        spark,
        [
            partial(assert_query_matches, lake_dir)
            for lake_dir in (small_lake, odd_lake, empty_lake)
        ],
    )
