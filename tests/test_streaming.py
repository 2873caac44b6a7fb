"""Tests for streaming jobs, covering late data, duplicates, restarts and micro-batch replay."""

import os
import time
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.lakes import (
    make_facility_change,
    list_data_files,
    make_discharge,
    create_dataframe,
    write_rows,
)
from tests.task_metrics import collect_task_metrics
from wardhouse.plans import schemas
from wardhouse.plans.star.convert import to_discharges
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.scratch import new_scratch_path
from wardhouse.streaming import loads, monitors
from wardhouse.streaming.feed import Feed

RECENT = datetime(2014, 6, 1, 23, 59)
LONG_AGO = datetime(2010, 1, 1)
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

FIRST_BATCH = [
    make_discharge(9, 1, exported_at=RECENT, apr_drg_code="9"),
    make_discharge(9, 1, exported_at=RECENT, apr_drg_code="9"),
    make_discharge(
        9,
        2,
        exported_at=RECENT,
        facility_id="2",
        total_costs="NaN",
        discharge_year="2014",
    ),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    *[make_discharge(1, line_no, exported_at=LONG_AGO) for line_no in (1, 2, 3)],
    make_discharge(
        9,
        3,
        exported_at=RECENT,
        facility_id="",
        apr_drg_code="1234",
        total_charges="N/A",
    ),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes an input file, runs a job on all available data and returns the target path.

    Each file's modification time is two years earlier than the previous file's.
    """
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    target_path = str(tmp_path / "table")

    def run_job(job, rows, table=schemas.RAW_DISCHARGES, replay=True):
        # Delete the commit log entry to simulate a crash right after the last micro-batch was written.
        for commit_file in checkpoint_dir.glob("commits/*0*") if replay else ():
            commit_file.unlink()
        file_index = len(list(landing_dir.glob("*")))
        write_rows(table, rows, landing_dir / f"{file_index}.parquet")
        os.utime(
            landing_dir / f"{file_index}.parquet",
            (time.time() - file_index * timedelta(days=730).total_seconds(),) * 2,
        )
        source = Feed(
            str(landing_dir),
            str(checkpoint_dir),
            files_per_increment=1,
            state_partitions=2,
        )
        job(spark, source, target_path).awaitTermination()
        return target_path

    return run_job


def test_discharge_load_preserves_source_duplicates_and_adds_none_on_replay(
    spark, deliver
):
    deliver(loads.stream_discharge_load, FIRST_BATCH)
    stored_df = schemas.DISCHARGE_LINES.read(
        spark, deliver(loads.stream_discharge_load, SECOND_BATCH)
    )
    expected_df = to_discharges(
        create_dataframe(spark, schemas.RAW_DISCHARGES, FIRST_BATCH + SECOND_BATCH),
        keep=list(schemas.LINE_KEY),
    )
    assert_same_rows(stored_df.collect(), expected_df.collect())


def test_resent_lines_are_deduplicated(spark, deliver):
    deliver(loads.stream_drop_resent, FIRST_BATCH)
    stored_df = schemas.DISCHARGE_LINES.read(
        spark, deliver(loads.stream_drop_resent, SECOND_BATCH)
    )
    assert_same_rows(
        loads.summarize_batch_totals(stored_df).collect(),
        [(1, 3, 3, 300.0), (9, 3, 3, 200.0)],
    )


def test_duplicates_within_micro_batch_are_detected_during_ledger_key_scan(
    spark, tmp_path, deliver
):
    unique_rows = [
        make_discharge(batch_id, line_no)
        for batch_id in range(20)
        for line_no in range(100)
    ]
    input_rows = unique_rows + unique_rows[:50]
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: deliver(loads.stream_drop_resent, input_rows)
    )
    assert schemas.DISCHARGE_LINES.read(spark, str(tmp_path / "table")).count() == len(
        unique_rows
    )
    # Expect three scans: one for the keys, one for batches with duplicates and one for batches without.
    assert sum(task.rows_read for task in tasks) // len(input_rows) == 3


def test_drops_null_keys_and_duplicates_within_and_across_micro_batches(spark, deliver):
    # Synthetic edge cases: null keys, an empty input file, and blocks that mix existing and new lines.
    null_keys = [(None, 1), (None, None), (1, None), (4, None)] * 2
    first_keys = [(1, 1), (2, 1), (3, 1), (3, 1)]
    second_keys = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 64)]
    for keys in (first_keys + null_keys, [], second_keys + [(3, 1)] * 2 + null_keys):
        target_path = deliver(
            loads.stream_drop_resent,
            [make_discharge(*key) for key in keys],
            replay=False,
        )
    stored_df = schemas.DISCHARGE_LINES.read(spark, target_path).select(
        *schemas.LINE_KEY
    )
    assert_same_rows(
        stored_df.collect(), [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 64)]
    )


def test_stale_changes_do_not_override_newer_updates_or_deletes(spark, deliver):
    apply_changes = partial(
        deliver, loads.stream_facility_changes, table=schemas.FACILITY_CHANGES
    )
    apply_changes(
        [
            make_facility_change(1, 50, "a"),
            make_facility_change(2, 50, "b", "delete"),
            make_facility_change(3, 50, "c", "delete"),
            make_facility_change(4, 50, "d"),
        ]
    )
    late_changes = [
        make_facility_change(5, 1, "a"),
        make_facility_change(6, 1, "b"),
        make_facility_change(7, 50, "c"),
        make_facility_change(8, 60, "d", "delete"),
        make_facility_change(9, 1, ""),
    ]
    current_df = loads.read_current_facilities(spark, apply_changes(late_changes * 2))
    assert_same_rows(
        current_df.select("id", "change_id").collect(), [("a", 1), ("c", 7)]
    )


def test_daily_checks_update_days_with_late_rows(spark, deliver):
    report_table = PublishedTable(
        monitors.DAILY_CHECKS, deliver(monitors.stream_daily_checks, FIRST_BATCH)
    )
    assert_same_rows(
        report_table.read(spark).collect(),
        [(date(2014, 6, 1), 3, 0, 1, 0, 0, 2, False)],
    )
    deliver(monitors.stream_daily_checks, SECOND_BATCH)
    expected = [
        (date(2014, 6, 1), 5, 0, 1, 1, 0, 4, False),
        (date(2010, 1, 1), 3, 0, 0, 0, 0, 0, True),
    ]
    assert_same_rows(report_table.read(spark).collect(), expected)


def test_zip_code_costs_count_distinct_facilities_and_sum_all_join_matches(
    spark, deliver
):
    facility_rows = [{"id": "1", "zip_code": "04100"}] * 2 + [
        {"id": "2", "zip_code": "04100"},
        {"id": "2"},
        {"id": "3"},
    ]
    job = partial(
        monitors.stream_zip_code_costs,
        facilities=create_dataframe(spark, schemas.MEDICAL_FACILITY, facility_rows),
    )
    totals_table = monitors.zip_code_totals(deliver(job, FIRST_BATCH))
    assert_same_rows(
        totals_table.read(spark).collect(), [("04100", 2, 160.0), (None, 1, None)]
    )
    deliver(job, SECOND_BATCH)
    assert_same_rows(
        totals_table.read(spark).collect(), [("04100", 2, 480.0), (None, 1, None)]
    )


def test_zip_code_costs_with_empty_facility_table(spark, deliver):
    job = partial(
        monitors.stream_zip_code_costs,
        facilities=create_dataframe(spark, schemas.MEDICAL_FACILITY, []).limit(0),
    )
    deliver(job, FIRST_BATCH)
    assert (
        monitors.zip_code_totals(deliver(job, SECOND_BATCH)).read(spark).collect() == []
    )


def test_prevalent_drg_switches_to_lower_code_on_tie(spark, deliver):
    drg_table = monitors.prevalent_drgs(
        deliver(monitors.stream_prevalent_drg, FIRST_BATCH)
    )
    assert_same_rows(
        drg_table.read(spark).collect(),
        [("1", "009", 2, 2, RECENT), ("2", "007", 1, 1, RECENT)],
    )
    deliver(monitors.stream_prevalent_drg, SECOND_BATCH)
    assert_same_rows(
        drg_table.read(spark).collect(),
        [("1", "007", 3, 6, RECENT), ("2", "007", 1, 1, RECENT)],
    )


def test_polling_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_path = str(tmp_path / "table")
    write_rows(schemas.RAW_DISCHARGES, FIRST_BATCH, landing_dir / "0.parquet")
    source = Feed(
        str(landing_dir),
        str(tmp_path / "checkpoint"),
        interval="100 milliseconds",
        state_partitions=3,
    )
    query = monitors.stream_daily_checks(spark, source, target_path)
    try:
        query.processAllAvailable()
        write_rows(schemas.RAW_DISCHARGES, SECOND_BATCH, tmp_path / "1.parquet")
        (tmp_path / "1.parquet").rename(landing_dir / "1.parquet")
        # Wait twice: a trigger that started before the file arrived can make the first call return early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    daily_rows = (
        PublishedTable(monitors.DAILY_CHECKS, target_path).read(spark).collect()
    )
    assert sum(row.row_count for row in daily_rows) == len(FIRST_BATCH + SECOND_BATCH)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("name", ["changes", "prevalent", "zip codes"])
def test_micro_batch_rewrites_only_affected_bucket(spark, deliver, name):
    facility_ids = list(map(str, range(100)))
    facilities_df = create_dataframe(
        spark,
        schemas.MEDICAL_FACILITY,
        [{"id": facility_id, "zip_code": facility_id} for facility_id in facility_ids],
    )
    lines = [make_discharge(facility_id=facility_id) for facility_id in facility_ids]
    job, open_table, rows, table = {
        "changes": (
            loads.stream_facility_changes,
            loads.facility_records,
            [
                make_facility_change(int(facility_id), 1, facility_id)
                for facility_id in facility_ids
            ],
            schemas.FACILITY_CHANGES,
        ),
        "prevalent": (
            monitors.stream_prevalent_drg,
            monitors.prevalent_drgs,
            lines,
            schemas.RAW_DISCHARGES,
        ),
        "zip codes": (
            partial(monitors.stream_zip_code_costs, facilities=facilities_df),
            monitors.zip_code_totals,
            lines,
            schemas.RAW_DISCHARGES,
        ),
    }[name]
    target_path = deliver(job, rows, table)
    files_before = list_data_files(f"{target_path}/buckets")
    deliver(job, rows[:1], table, replay=False)
    files_after = list_data_files(f"{target_path}/buckets")
    assert (
        len(files_before) > 10
        and files_before < files_after
        and len(files_after - files_before) == 1
    )
    assert open_table(target_path).read(spark).count() == len(facility_ids)


def test_scratch_files_do_not_accumulate_across_micro_batches(spark, deliver):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    entries_before = set(scratch_dir.iterdir())
    deliver(loads.stream_drop_resent, FIRST_BATCH)
    deliver(loads.stream_drop_resent, SECOND_BATCH)
    assert set(scratch_dir.iterdir()) == entries_before


@pytest.mark.parametrize("chosen", [None, HDFS_STATE_STORE_PROVIDER])
def test_drg_counts_use_rocksdb_state_store_unless_overridden(spark, tmp_path, chosen):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(config_key, chosen)
    write_rows(schemas.RAW_DISCHARGES, FIRST_BATCH, tmp_path / "landing" / "0.parquet")
    source = Feed(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), state_partitions=2
    )
    query = monitors.stream_prevalent_drg(session, source, str(tmp_path / "table"))
    query.awaitTermination()
    [state_operator] = query.lastProgress["stateOperators"]
    assert ("rocksdbPutCount" in state_operator["customMetrics"]) == (chosen is None)
    assert session.conf.get(config_key, None) == chosen
