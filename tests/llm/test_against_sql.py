"""Compare corpus queries with their DuckDB SQL equivalents, where available, on the sample corpus."""

import pytest

from tests.comparison import assert_matches_sql
from wardhouse.llm import queries, statements


@pytest.mark.parametrize(
    "name",
    ["maximal_chats", "deduplicated_lines", "quality_verdicts", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, small_lake, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_lake),
        getattr(statements, name.upper()),
        small_lake,
    )
