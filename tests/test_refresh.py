"""Tests for raw file loads, the daily refresh and restarting it after a failure."""

from dataclasses import replace

import pytest

from tests import lakes
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.task_metrics import collect_task_metrics
from wardhouse.plans import schemas
from wardhouse.plans.lake import Lake
from wardhouse.plans.reports.queries import (
    most_prevalent_drg_per_facility,
    top_drg_by_charges,
    top_zip_codes_by_cost,
)
from wardhouse.plans.sql import with_views
from wardhouse.plans.star import loads, refresh


@pytest.fixture(scope="module")
def odd_files(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = lakes.edge_case_tables()
    (raw_dir / "book.json").write_text(
        "\n".join(row["body"] for row in tables["drg_code_book"])
    )
    return refresh.RawFiles(
        lakes.write_csv(
            raw_dir / "discharges.csv",
            schemas.DISCHARGE_HEADERS,
            tables["raw_discharges"],
        ),
        lakes.write_csv(
            raw_dir / "facilities.csv",
            schemas.REGISTER_HEADERS,
            tables["raw_facilities"],
        ),
        str(raw_dir / "book.json"),
    )


def assert_star_is_complete(spark, root, odd_lake):
    for table in schemas.STAR_TABLES:
        assert_matches_sql(
            Lake(spark, root).read(table),
            with_views(f"SELECT * FROM {table.name}"),
            odd_lake,
        )


def test_restart_reruns_only_incomplete_loads(spark, tmp_path, odd_files, odd_lake):
    root = str(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.refresh_star(
            spark,
            replace(odd_files, discharges=f"{root}/late.csv"),
            root,
            "2014-01-01T07:00",
        )
    completed_files = lakes.list_data_files(root)
    schemas.DISCHARGE.replace(
        Lake(spark, odd_lake).discharges.limit(5), schemas.DISCHARGE.under(root)
    )

    assert refresh.refresh_star(spark, odd_files, root, "2014-01-01T07:00").written == [
        "discharge",
        "apr_mdc_code",
    ]
    assert completed_files and completed_files < lakes.list_data_files(root)
    assert_star_is_complete(spark, root, odd_lake)
    assert (
        refresh.refresh_star(spark, odd_files, root, "2014-01-01T07:00").written == []
    )


@pytest.mark.parametrize("label_count, passes", [(30, 1), (2000, 2)])
def test_restart_scans_export_once_unless_label_cardinality_is_high(
    spark, tmp_path, odd_files, label_count, passes
):
    labels = [f"Label {i}" for i in range(label_count)]
    rows = [
        lakes.make_discharge(apr_mdc_description=labels[i % label_count])
        for i in range(2000)
    ]
    raw_files = replace(
        odd_files,
        discharges=lakes.write_csv(
            tmp_path / "export.csv", schemas.DISCHARGE_HEADERS, rows
        ),
    )
    root = str(tmp_path / "star")
    loaders = refresh.build_star_loaders(spark, raw_files)
    completed_loaders = {
        table: loaders[table]
        for table in (schemas.MEDICAL_FACILITY, schemas.APR_DRG_CODE)
    }
    refresh.run_loaders(spark, completed_loaders, root, "daily")

    tasks = collect_task_metrics(
        spark, tmp_path, lambda: refresh.refresh_star(spark, raw_files, root, "daily")
    )
    assert sum(task.rows_read for task in tasks) // len(rows) == passes
    assert Lake(spark, root).discharges.count() == len(rows)
    assert_same_rows(
        Lake(spark, root).mdc_codes.collect(), [("05", label) for label in labels]
    )


@pytest.mark.parametrize(
    "failing", [schemas.DISCHARGE, schemas.APR_MDC_CODE], ids=lambda table: table.name
)
def test_discharge_and_mdc_loads_complete_and_resume_independently(
    spark, tmp_path, odd_files, odd_lake, failing
):
    def fail_load(_):
        raise OSError("connection lost")

    root = str(tmp_path)
    with pytest.raises(OSError):
        refresh.run_loaders(
            spark,
            refresh.build_star_loaders(spark, odd_files) | {failing: fail_load},
            root,
            "daily",
        )
    assert refresh.refresh_star(spark, odd_files, root, "daily").written == [
        failing.name
    ]
    assert_star_is_complete(spark, root, odd_lake)


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_load_is_retried_exactly_once(spark, tmp_path, failures):
    attempts = []

    def flaky_loader(target_path):
        attempts.append(target_path)
        if len(attempts) <= failures:
            raise OSError("connection lost")

    def run_load():
        return refresh.run_loaders(
            spark, {schemas.APR_MDC_CODE: flaky_loader}, str(tmp_path), "daily"
        )

    if failures == 2:
        pytest.raises(OSError, run_load)
        assert len(attempts) == 2
    assert run_load() == ["apr_mdc_code"]
    assert len(attempts) == failures + 1


def test_folder_with_mixed_csv_schemas_matches_single_file_load(
    spark, tmp_path, odd_lake
):
    rows = lakes.edge_case_tables()["raw_discharges"]
    lakes.write_csv(tmp_path / "1-north.csv", schemas.DISCHARGE_HEADERS, rows[:100])
    lakes.write_csv(
        tmp_path / "2-south.csv",
        ("Ward", *reversed(schemas.DISCHARGE_HEADERS)),
        rows[100:],
    )
    stored_df = loads.load_discharge_folder(
        spark, f"{tmp_path}/*.csv", str(tmp_path / "table")
    )
    assert dict(stored_df.groupBy("file_id").count().collect()) == {
        1: 100,
        2: len(rows) - 100,
    }
    assert_matches_sql(
        stored_df.drop("file_id"), with_views("SELECT * FROM discharge"), odd_lake
    )
