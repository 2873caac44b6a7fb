"""Test the cuckoo filter and compare the line index with a dictionary-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    prose,
    with_extra_columns,
)
from wardhouse.llm.cuckoo import CuckooFilter, FilterFullError, FilterShards
from wardhouse.llm.line_dedup import LineIndex, LineRules, drop_repeated_lines

COMMON_LINE = "This line is on every page"


def key_of(line):
    return line.encode().strip().lower().decode()


def brute_force_line_dedup(rows, indexed_rows=None):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows if indexed_rows is None else indexed_rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 20 and doc_id is not None:
                doc_ids_by_key[key].add(doc_id)
    owner_by_key = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_key.items()
        if len(doc_ids) >= 3
    }
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        retained_lines = {
            i: line
            for i, line in lines.items()
            if owner_by_key.get(key_of(line), doc_id) == doc_id
        }
        yield doc_id, "\n".join(retained_lines.values()), len(lines), sorted(
            lines.keys() - retained_lines.keys()
        )


def random_rows(seed, doc_ids, n_distinct_lines):
    rng = random.Random(seed)
    lines = [prose(i, 4) for i in range(n_distinct_lines)]
    return [
        (doc_id, "\n".join([COMMON_LINE, *rng.choices(lines, k=12)]))
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    present, deleted, absent = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 7000)
    )
    cuckoo = CuckooFilter.of(present)
    cuckoo.insert(deleted)
    cuckoo.delete(deleted)
    shards = FilterShards([bytes(CuckooFilter.of(absent[:9])), None, bytes(cuckoo)])
    assert shards.contains(
        np.repeat([0, 2], [9, 7000]), np.r_[absent[:9], present]
    ).all()
    assert not shards.contains(1, present).any()
    assert shards.contains(2, np.r_[deleted, absent]).mean() < 0.001
    with pytest.raises(FilterFullError):
        cuckoo.insert(np.r_[deleted, absent])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_edge_cases_with_and_without_broadcast(
    spark, many_partitions, broadcast_bytes
):
    boundary_lines = "\n".join(["x" * 19, "😀" * 19, "😀" * 20])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{boundary_lines}\n \t{COMMON_LINE.upper()}\r\n{'É' * 20}"),
        (21, f"{boundary_lines}\n {COMMON_LINE}\n{'é' * 20}"),
        (22, f"{boundary_lines}\n{COMMON_LINE}\n{'é' * 20}\n"),
        (23, "\n".join([COMMON_LINE, "short"] * 30_000)),
        *[(24, f"{COMMON_LINE}\nin one document, three times over")] * 3,
        (25, f"{COMMON_LINE}\n{COMMON_LINE}"),
        (25, f"the same id with another text\n{COMMON_LINE}"),
        (None, f"{COMMON_LINE}\n{'é' * 20}"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    result = LineIndex.empty(spark).insert(docs).deduplicate(docs, broadcast_bytes)
    assert_same_rows(result.collect(), list(brute_force_line_dedup(rows)))


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_rows = random_rows(1, range(8), 30)
    new_rows = random_rows(2, range(8, 160), 500)
    all_docs = spark.createDataFrame(initial_rows + new_rows, DOCUMENTS_SCHEMA)

    def assert_matches_brute_force(index, indexed_rows):
        assert_same_rows(
            index.deduplicate(all_docs).collect(),
            list(brute_force_line_dedup(initial_rows + new_rows, indexed_rows)),
        )

    initial_index = LineIndex.empty(spark, LineRules(shards=2)).insert(
        spark.createDataFrame(initial_rows, DOCUMENTS_SCHEMA)
    )
    initial_index.insert(all_docs).save(str(tmp_path))
    updated_index = LineIndex.load(spark, str(tmp_path))
    assert updated_index.filter_bytes > initial_index.filter_bytes
    assert_matches_brute_force(updated_index, initial_rows + new_rows)

    reverted_index = updated_index.delete(
        spark.createDataFrame([*new_rows, (999, None), (None, None)], DOCUMENTS_SCHEMA)
    )
    assert_matches_brute_force(reverted_index, initial_rows)
    assert_same_rows(reverted_index.counts.collect(), initial_index.counts.collect())
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.buckets, "<u2"))
        for row in reverted_index.filters.collect()
    )
    assert n_fingerprints == initial_index.counts.filter("n_docs >= 3").count()


def test_preserves_extra_columns_unless_they_collide_with_outputs(spark):
    names = ("row", "found", "lines", "high", "a.b")
    rows = drop_repeated_lines(
        with_extra_columns(
            create_documents(spark, [COMMON_LINE] * 3), *names, "N_LINES"
        )
    ).collect()
    assert sorted((row.text, row.n_lines) for row in rows) == [
        ("", 1),
        ("", 1),
        (COMMON_LINE, 1),
    ]
    assert {row[name] for row in rows for name in names} == {"extra"}


def test_empty_table(spark):
    assert drop_repeated_lines(create_documents(spark, [])).collect() == []
