"""Tests for report results after quality gates, maintenance jobs and releases. Uses synthetic data."""

from datetime import datetime

import pytest

from tests import lakes
from tests.lakes import make_facility_change, make_discharge
from wardhouse.cli import main
from wardhouse.plans import schemas
from wardhouse.plans.lake import Lake
from wardhouse.plans.quality.gates import HELD_BATCHES
from wardhouse.plans.reports.queries import top_drg_by_charges, top_zip_codes_by_cost
from wardhouse.plans.star import release


@pytest.fixture
def lake_dir(tmp_path):
    """Create a lake with a duplicate row in a valid batch, a cost-outlier batch, a ZIP change and a renamed DRG."""
    edition = {
        "edition_id": 1,
        "issued_at": datetime(2012, 1, 1),
        "body": lakes.code_book([(7, "New", 5, "M")]),
    }
    return lakes.write_lake(
        tmp_path / "lake",
        raw_discharges=[
            make_discharge(),
            make_discharge(),
            make_discharge(2, total_costs="99000000", apr_mdc_description="HEART"),
        ],
        raw_facilities=[
            {"facility_id": "1", "facility_zip_code": "04100"},
            {"facility_id": "2"},
        ],
        facility_changes=[
            make_facility_change(1, 1, "1", facility_zip_code="04999"),
            make_facility_change(2, 1, "2", "delete"),
        ],
        drg_code_book=[{"body": lakes.code_book([(7, "Old", 5, "M")])}],
        code_book_editions=[edition],
    )


def collect_query_results(spark, root):
    return (
        top_zip_codes_by_cost(spark, root).collect()
        + top_drg_by_charges(spark, root).collect()
    )


def test_reports_read_quality_gate_and_maintenance_output(spark, lake_dir, capsys):
    assert collect_query_results(spark, lake_dir) == [
        ("04100", 1, 99_000_080),
        ("007", "Old", "HEART", 600),
    ]
    main(["publish-checked-batches", lake_dir, lake_dir])
    main(["query", "top_zip_codes_by_cost", lake_dir])
    assert "|80.0 " in capsys.readouterr().out
    for command in ("upsert-facilities", "merge-code-books", "repair-mdc-labels"):
        main([command, lake_dir, lake_dir])
    assert collect_query_results(spark, lake_dir) == [
        ("04999", 1, 80),
        ("007", "New", "Heart", 200),
    ]
    assert [row.id for row in Lake(spark, lake_dir).facilities.collect()] == ["1"]


def test_release_is_atomic_and_existing_readers_keep_their_snapshot(
    spark, lake_dir, tmp_path
):
    root = str(tmp_path / "released")
    input_paths = [
        table.under(lake_dir)
        for table in lakes.RAW_TABLES
        if table is not schemas.RAW_INFECTIONS
    ]
    main(["release-star", *input_paths, root])
    first_release_results = [("04999", 1, 40), ("007", "New", "Heart", 100)]
    assert collect_query_results(spark, root) == first_release_results
    assert [row.batch_id for row in Lake(spark, root).read(HELD_BATCHES).collect()] == [
        2
    ]

    def fail_load(_):
        raise OSError("connection lost")

    lakes.write_rows(
        schemas.RAW_DISCHARGES, [make_discharge(3), make_discharge(4)], input_paths[0]
    )
    lakes.write_rows(schemas.FACILITY_CHANGES, [], input_paths[2])
    failing_loaders = release.build_release_loaders(
        Lake(spark, lake_dir).read, root
    ) | {schemas.APR_MDC_CODE: fail_load}
    with pytest.raises(OSError):
        release.publish_release(spark, failing_loaders, root)
    assert collect_query_results(spark, root) == first_release_results

    existing_reader = Lake(spark, root)
    assert existing_reader.discharges.count() == 1
    main(["release-star", *input_paths, root])
    assert collect_query_results(spark, root) == [
        ("04100", 1, 80),
        ("007", "New", "Heart", 200),
    ]
    assert [row.zip_code for row in existing_reader.facilities.collect()] == ["04999"]
