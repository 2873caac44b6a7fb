"""Tests for the data written by quality gates, incremental loads and merges."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.lakes import (
    make_facility_change,
    list_data_files,
    make_discharge,
    create_dataframe,
)
from wardhouse.plans import schemas
from wardhouse.plans.code_books import reconcile
from wardhouse.plans.facilities import changes
from wardhouse.plans.lake import Lake
from wardhouse.plans.maintenance import incremental, layout, line_ledger
from wardhouse.plans.quality import gates
from wardhouse.plans.reports.distributions import rank_discharges_by_charges
from wardhouse.plans.sql import load_statement, with_views
from wardhouse.plans.star.convert import (
    to_discharges,
    to_facilities,
    to_facility_changes,
)
from wardhouse.plans.star.queries import star_join
from wardhouse.sources import folders
from wardhouse.sources.tables import Table


def create_raw_discharges(spark, *rows):
    return create_dataframe(spark, schemas.RAW_DISCHARGES, rows)


def test_every_row_is_written_to_either_facts_or_quarantine(spark, tmp_path, odd_lake):
    raw_df = Lake(spark, odd_lake).read(schemas.RAW_DISCHARGES)
    gates.quarantine_discharges(raw_df, str(tmp_path))
    result = gates.quarantine_discharges(raw_df, str(tmp_path))
    combined_df = result.facts.unionByName(
        to_discharges(result.quarantine.select("raw.*"))
    )
    assert_matches_sql(combined_df, with_views("SELECT * FROM discharge"), odd_lake)
    assert [check.passed for check in result.report.collect()] == [True] * 4


def test_invalid_batch_is_fully_quarantined_and_interrupted_run_publishes_nothing(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    invalid_batch = [
        make_discharge(2, 1, facility_id="b"),
        make_discharge(2, 2, facility_id="b", total_costs="-1"),
    ]
    gates.publish_checked_batches(
        create_raw_discharges(
            spark, make_discharge(1, facility_id="a"), *invalid_batch
        ),
        root,
    )
    quarantined_df = gates.HELD_BATCHES.read(spark, gates.HELD_BATCHES.under(root))
    assert_same_rows(
        quarantined_df.collect(), create_raw_discharges(spark, *invalid_batch).collect()
    )

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(folders, "create_marker", raise_interrupted)
    with pytest.raises(InterruptedError):
        gates.publish_checked_batches(
            create_raw_discharges(spark, make_discharge(3, facility_id="c")), root
        )
    assert [
        row.facility_id
        for row in gates.published_discharges(root).read(spark).collect()
    ] == ["a"]


def test_append_deduplicates_lines_and_preserves_existing_files(spark, tmp_path):
    path = str(tmp_path / "facts")
    lines = [
        make_discharge(1, 1),
        make_discharge(1, 2),
        make_discharge(2, 1),
        make_discharge(2, 2, apr_severity_of_illness_code=None),
    ]
    incremental.append_new_discharges(
        create_raw_discharges(spark, lines[0], lines[0]), path, 1
    )
    # Simulate run 2 failing after committing one line, then being retried.
    incremental.append_new_discharges(create_raw_discharges(spark, lines[2]), path, 2)
    files_before = list_data_files(path)
    incremental.append_new_discharges(
        create_raw_discharges(spark, *lines, *lines), path, 2
    )
    incremental.append_new_discharges(create_raw_discharges(spark), path, 3)
    stored_df = incremental.append_new_discharges(
        create_raw_discharges(spark, *lines), path, 4
    )

    assert files_before < list_data_files(path)
    expected = [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 2)]
    assert_same_rows(
        stored_df.select("batch_id", "line_no", "load_run").collect(), expected
    )


def test_append_with_old_duplicate_does_not_scan_target_table(spark, tmp_path):
    path = tmp_path / "facts"
    incremental.append_new_discharges(
        create_raw_discharges(
            spark, *[make_discharge(batch_id) for batch_id in (1, 5000, 9000)]
        ),
        str(path),
        1,
    )
    [pending_file, committed_file] = path.glob(
        f"*/shelf={5000 // line_ledger.BATCHES_PER_RANGE}/part-*"
    )
    original_contents = {
        file: file.read_bytes()
        for file in [pending_file, committed_file, *path.glob("*=*/part-*")]
    }
    # Corrupt these files so that the append fails if it opens any of them.
    for file in original_contents:
        file.write_text("not Parquet")
    incremental.append_new_lines(
        create_raw_discharges(spark, make_discharge(1), make_discharge(9001)),
        schemas.DISCHARGE_LINES,
        str(path),
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    stored_df = schemas.DISCHARGE_LINES.read(spark, str(path))
    assert sorted(row.batch_id for row in stored_df.collect()) == [1, 5000, 9000, 9001]


@pytest.mark.parametrize("committed", [0, 1, 2])
def test_append_recovers_from_interrupted_commit(spark, tmp_path, committed):
    class FailingTable(Table):
        def append(self, df, path):
            super().append(df.limit(committed), path)
            raise InterruptedError

    table = schemas.DISCHARGE_LINES
    path = str(tmp_path / "facts")
    lines = [make_discharge(1, line_no) for line_no in range(4)]
    table.write(
        to_discharges(
            create_raw_discharges(spark, lines[0]), keep=list(schemas.LINE_KEY)
        ),
        path,
    )
    with pytest.raises(InterruptedError):
        incremental.append_new_lines(
            create_raw_discharges(spark, *lines[:3]), FailingTable(**vars(table)), path
        )
    incremental.append_new_lines(create_raw_discharges(spark, *lines), table, path)
    assert sorted(row.line_no for row in table.read(spark, path).collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_append_distinguishes_line_numbers_across_bigint_range(
    spark, tmp_path, many_partitions
):
    path = str(tmp_path / "facts")
    line_numbers = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**40, 2**63 - 1]
    lines = [
        make_discharge(batch_id, line_no)
        for batch_id in (-1, 2**62)
        for line_no in line_numbers
    ]
    incremental.append_new_discharges(
        create_raw_discharges(spark, *lines[::2]), path, 0
    )
    stored_df = incremental.append_new_discharges(
        create_raw_discharges(spark, *lines), path, 1
    )
    expected = [
        (line["batch_id"], line["line_no"], i % 2) for i, line in enumerate(lines)
    ]
    assert_same_rows(
        stored_df.select("batch_id", "line_no", "load_run").collect(), expected
    )


def test_reload_overwrites_only_year_partitions_with_late_rows(spark, tmp_path):
    def create_facts(*years):
        return to_discharges(
            create_raw_discharges(
                spark, *[make_discharge(discharge_year=year) for year in years]
            )
        )

    path = str(tmp_path / "facts")
    initial_years = ["2010", "2011", None]
    late_years = ["2011", "2014", "FY13"]
    incremental.DISCHARGE_BY_YEAR.replace(create_facts(*initial_years), path)
    files_before = list_data_files(path)
    report_df = incremental.reload_late_years(
        create_facts(*initial_years, *late_years), create_facts(*late_years), path
    ).drop("total_charges")
    expected = [
        (2010, 1, 1, False),
        (2011, 1, 2, True),
        (2014, 0, 1, True),
        (None, 1, 2, True),
    ]
    assert_same_rows(report_df.collect(), expected)

    incremental.reload_late_years(
        create_facts(*initial_years, *late_years), create_facts(*late_years), path
    )
    stored_df = incremental.DISCHARGE_BY_YEAR.read(spark, path)
    assert Counter(row.discharge_year for row in stored_df.collect()) == {
        2010: 1,
        2011: 2,
        2014: 1,
        None: 2,
    }
    assert {
        Path(file).parent.name for file in files_before & list_data_files(path)
    } == {"discharge_year=2010"}


@pytest.mark.parametrize("limit", [20, 10_000])
def test_repartition_limits_rows_per_file_and_file_count(
    spark, tmp_path, odd_lake, many_partitions, limit
):
    target_path = tmp_path / "fine"
    source_path = Lake(spark, odd_lake).stored_path(schemas.DISCHARGE)
    report = layout.repartition_discharges(
        spark, source_path, str(target_path), limit
    ).collect()

    row_counts_by_partition = [
        [pq.read_metadata(file).num_rows for file in partition.glob("*.parquet")]
        for partition in target_path.glob("*/*")
    ]
    assert sorted(row[2:] for row in report) == sorted(
        (sum(counts), len(counts), max(counts), limit)
        for counts in row_counts_by_partition
    )
    for counts in row_counts_by_partition:
        assert max(counts) <= limit and len(counts) <= 2 * math.ceil(
            sum(counts) / limit
        )
    assert_matches_sql(
        layout.DISCHARGE_BY_YEAR_AND_SEVERITY.read(spark, str(target_path)),
        with_views("SELECT * FROM discharge"),
        odd_lake,
    )


def test_ranked_output_is_globally_sorted_in_filename_order(
    spark, tmp_path, odd_lake, many_partitions
):
    stored_df = rank_discharges_by_charges(
        Lake(spark, odd_lake).lines, str(tmp_path / "ranked"), rows_per_task=1
    )
    files = sorted((tmp_path / "ranked").glob("*.parquet"))
    ranks = [
        rank or math.inf
        for file in files
        for rank in pq.read_table(file)["charge_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == sorted(ranks)
    assert_matches_sql(
        stored_df, load_statement("reports/rank_discharges_by_charges"), odd_lake
    )


def test_facility_upsert_is_idempotent_and_ignores_stale_changes(spark, tmp_path):
    def upsert(*rows):
        merged_df = changes.upsert_facilities(
            to_facility_changes(
                create_dataframe(spark, schemas.FACILITY_CHANGES, rows)
            ),
            path,
        )
        return merged_df.select("id", "description", "change_id").collect()

    path = str(tmp_path / "facilities")
    register_rows = [
        {"facility_id": facility_id, "description": "Clinic"}
        for facility_id in ("a", "a", "b", "c", "c", None)
    ]
    changes.initialize_from_register(
        to_facilities(create_dataframe(spark, schemas.RAW_FACILITIES, register_rows)),
        path,
    )
    latest_changes = [
        make_facility_change(3, 9, "a", description="Hospital"),
        make_facility_change(4, 9, "b", "delete"),
    ]
    expected = [
        ("a", "Hospital", 3),
        ("c", "Clinic", None),
        ("c", "Clinic", None),
        (None, "Clinic", None),
    ]
    assert_same_rows(upsert(*latest_changes), expected)
    assert_same_rows(
        upsert(
            make_facility_change(5, 1, "a", description="Hospice"),
            make_facility_change(6, 1, "b"),
        ),
        expected,
    )
    assert_same_rows(upsert(*latest_changes), expected)


def test_code_book_merge_is_idempotent_and_handles_out_of_order_editions(
    spark, tmp_path, odd_lake
):
    lake = Lake(spark, odd_lake)
    path = str(tmp_path / "codes")
    reconcile.initialize_from_master(lake.read(schemas.DRG_CODE_BOOK), path)
    for predicate in ("edition_id = 1", "edition_id <> 1", "edition_id = 0"):
        merged_df = reconcile.merge_code_books(
            lake.read(schemas.CODE_BOOK_EDITIONS).filter(predicate), path
        )
    assert_matches_sql(
        merged_df, load_statement("code_books/merge_code_books"), odd_lake
    )


def test_wide_table_and_star_schema_tables_are_queryable_by_name(spark, odd_lake):
    star_join(spark, odd_lake)
    assert_matches_sql(
        spark.sql("SELECT * FROM wide_discharge"),
        load_statement("star/star_join"),
        odd_lake,
    )
    for table in schemas.STAR_TABLES:
        query = f"SELECT * FROM {table.name}"
        assert_matches_sql(spark.sql(query), with_views(query), odd_lake)
