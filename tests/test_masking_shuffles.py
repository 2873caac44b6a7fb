"""Tests for the shuffle volume of the masked extract."""

from tests.lakes import make_discharge, write_lake
from tests.task_metrics import collect_task_metrics
from wardhouse.plans.lake import Lake
from wardhouse.plans.quality.masking import MASKED_DISCHARGE, publish_masked_extract


def test_rows_are_shuffled_only_for_masking_level_and_reordering(
    spark, tmp_path, many_partitions
):
    rows = [
        make_discharge(batch_id, line_no)
        for batch_id in range(20)
        for line_no in range(100)
    ]
    lake = Lake(spark, write_lake(tmp_path / "lake", raw_discharges=rows + rows[:50]))
    target_path = str(tmp_path / "extract")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: publish_masked_extract(lake.lines, target_path)
    )
    assert MASKED_DISCHARGE.read(spark, target_path).count() == len(rows)
    assert sum(task.rows_shuffled for task in tasks) < 2.2 * len(rows)
