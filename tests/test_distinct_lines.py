"""Test that resent lines are deduplicated without shuffling batches that have no duplicates."""

import pytest

from tests.comparison import assert_same_rows
from tests.lakes import make_discharge, create_dataframe, write_lake
from tests.task_metrics import collect_task_metrics
from wardhouse.plans.lake import Lake
from wardhouse.plans.maintenance import incremental, line_ledger
from wardhouse.plans.quality import gates
from wardhouse.plans.schemas import DISCHARGE, DISCHARGE_LINES, RAW_DISCHARGES
from wardhouse.plans.star.convert import to_discharges
from wardhouse.plans.star.release import build_release_loaders


@pytest.mark.parametrize("broadcast_batches", [0, 100])
def test_removes_duplicate_lines(spark, monkeypatch, broadcast_batches):
    monkeypatch.setattr(line_ledger, "MAX_BROADCAST_BATCHES", broadcast_batches)
    keys = [
        (batch_id, line_no)
        for batch_id in (None, 0, 1, 2, 3)
        for line_no in (None, -1, 0, 63, 64, 2**40)
    ]
    duplicate_keys = [(None, 0), (1, None), (2, 63), (2, 63), (2, -1)]
    lines_df = spark.createDataFrame(
        keys + duplicate_keys, "batch_id long, line_no long"
    )
    assert_same_rows(line_ledger.deduplicate_lines(lines_df).collect(), keys)


def test_release_shuffles_only_batches_with_duplicates(spark, tmp_path):
    rows = [
        make_discharge(batch_id, line_no)
        for batch_id in range(20)
        for line_no in range(100)
    ]
    lake = Lake(spark, write_lake(tmp_path / "lake", raw_discharges=rows + rows[:50]))
    loader = build_release_loaders(lake.read, str(tmp_path / "root"))[DISCHARGE]
    target = str(tmp_path / "facts")
    tasks = collect_task_metrics(spark, tmp_path, lambda: loader(target))
    assert DISCHARGE.read(spark, target).count() == len(rows)
    assert sum(task.rows_shuffled for task in tasks) < len(rows) / 5


def test_release_detects_failed_batches_and_duplicates_in_one_scan(spark, tmp_path):
    rows = [
        make_discharge(batch_id, line_no)
        for batch_id in range(20)
        for line_no in range(100)
    ]
    input_rows = [*rows, rows[0], make_discharge(1, 100, total_costs="-1")]
    lake = Lake(spark, write_lake(tmp_path / "lake", raw_discharges=input_rows))
    loader = build_release_loaders(lake.read, str(tmp_path / "root"))[DISCHARGE]
    target = str(tmp_path / "facts")
    tasks = collect_task_metrics(spark, tmp_path, lambda: loader(target))
    assert DISCHARGE.read(spark, target).count() == 1900
    # One scan validates the batches, then one each reads the failed batches, those with duplicates, and the rest.
    assert sum(task.rows_read for task in tasks) // len(input_rows) == 4


# Synthetic edge cases: null keys, duplicates, and batches whose contents differ between line-number blocks.
EDGE_CASE_LINES = [
    *[make_discharge(None, 1, total_costs="-1")] * 2,
    *[make_discharge(None, None)] * 2,
    *[make_discharge(1, None)] * 2,
    *[
        make_discharge(2, 63),
        make_discharge(2, 63),
        make_discharge(2, 64, total_costs=None),
    ],
    *[make_discharge(3, line_no, total_charges="") for line_no in (1, 64)],
    *[
        make_discharge(4, 1),
        make_discharge(4, 1),
        make_discharge(4, 64, total_charges="NaN"),
    ],
    *[make_discharge(5, -1, apr_drg_code="1234"), make_discharge(5, 2**40)],
    *[
        make_discharge(6, 1, apr_mdc_code=None),
        make_discharge(7, 1, total_costs="0", total_charges="15000000"),
    ],
]


@pytest.mark.parametrize("rows, fact_count", [(EDGE_CASE_LINES, 6), ([], 0)])
def test_release_matches_separate_validation_and_deduplication(
    spark, tmp_path, rows, fact_count
):
    raw_df = create_dataframe(spark, RAW_DISCHARGES, rows)
    root = str(tmp_path / "root")
    expected_root = str(tmp_path / "apart")
    build_release_loaders(lambda _: raw_df, root)[DISCHARGE](DISCHARGE.under(root))
    _, valid_df = gates.quarantine_failed_batches(raw_df, expected_root)
    facts_df = DISCHARGE.replace(
        to_discharges(line_ledger.deduplicate_lines(valid_df)),
        DISCHARGE.under(expected_root),
    )
    assert facts_df.count() == fact_count
    for table in (DISCHARGE, gates.BATCH_VERDICTS, gates.HELD_BATCHES):
        assert_same_rows(
            *[
                table.read(spark, table.under(base_dir)).collect()
                for base_dir in (root, expected_root)
            ]
        )


def test_append_shuffles_only_batches_with_duplicates(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    rows = [make_discharge(batch_id, 1) for batch_id in range(5000)]
    target = str(tmp_path / "facts")
    raw_df = Lake(
        spark, write_lake(tmp_path / "lake", raw_discharges=rows + rows[5:50])
    ).read(RAW_DISCHARGES)
    incremental.append_new_lines(
        raw_df.filter("batch_id BETWEEN 1 AND 10"), DISCHARGE_LINES, target
    )
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: incremental.append_new_lines(raw_df, DISCHARGE_LINES, target),
    )
    assert sorted(
        line.batch_id for line in DISCHARGE_LINES.read(spark, target).collect()
    ) == list(range(5000))
    # Batch 0 and batches 50 and up are read and written by a single task, with no shuffle.
    assert (5045, 4951) in [(task.rows_read, task.rows_written) for task in tasks]
