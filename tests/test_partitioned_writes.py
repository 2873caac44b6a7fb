"""Tests that tasks writing a partitioned table do not buffer their rows in memory."""

from pkgutil import resolve_name

import pytest

from tests.comparison import assert_same_rows
from tests.lakes import make_discharge, write_lake
from tests.task_metrics import collect_task_metrics
from wardhouse.plans.lake import Lake
from wardhouse.plans.maintenance import layout
from wardhouse.plans.schemas import DISCHARGE, SEVERITY
from wardhouse.sources.tables import Table

NUMBERS_TABLE = Table("numbers", {"id": "bigint", "folder": "bigint"}, ("folder",))
FACT_WRITERS = [
    "maintenance.queries:repartition_discharges",
    "star.queries:check_discharge_table",
    "star.queries:check_code_widths",
    "star.queries:check_amounts",
    "quality.queries:quarantine_discharges",
    "star.queries:check_all_tables",
]


@pytest.mark.parametrize("name", FACT_WRITERS)
def test_fact_writes_do_not_buffer_rows_in_memory(spark, tmp_path, name):
    rows = [
        make_discharge(1, line_no, **{SEVERITY: str(line_no % 4)})
        for line_no in range(400)
    ]
    lake_dir = write_lake(tmp_path / "lake", raw_discharges=rows)
    job = resolve_name(f"wardhouse.plans.{name}")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: job(spark.newSession(), lake_dir)
    )
    assert {task.peak_memory for task in tasks if task.rows_written >= 100} == {0}


@pytest.mark.parametrize("years", [1, 80])
def test_repartition_writes_about_one_file_per_task_without_sorting_facts(
    spark, tmp_path, configure, years
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        make_discharge(1, line_no, discharge_year=str(1940 + line_no % years))
        for line_no in range(2000)
    ]
    source_path = Lake(
        spark, write_lake(tmp_path / "lake", raw_discharges=rows)
    ).stored_path(DISCHARGE)
    target_path = str(tmp_path / "fine")
    max_rows_per_file = 200
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: layout.repartition_discharges(
            spark, source_path, target_path, max_rows_per_file
        ),
    )
    assert_same_rows(
        layout.DISCHARGE_BY_YEAR_AND_SEVERITY.read(spark, target_path).collect(),
        DISCHARGE.read(spark, source_path).collect(),
    )
    assert max(task.rows_written for task in tasks) < 2 * max_rows_per_file
    assert sum(task.rows_written for task in tasks if task.peak_memory == 0) == len(
        rows
    )
    assert sum(task.rows_shuffled for task in tasks) < 2 * len(rows)


def test_repartition_of_empty_table_writes_no_files(spark, tmp_path, empty_lake):
    source_path = Lake(spark, empty_lake).stored_path(DISCHARGE)
    assert (
        layout.repartition_discharges(
            spark, source_path, str(tmp_path / "fine")
        ).collect()
        == []
    )


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    df = (
        spark.newSession()
        .range(0, 500, 1, 1)
        .selectExpr("id", "nullif(id % 50, 7) AS folder")
    )
    assert sorted(NUMBERS_TABLE.replace(df, str(tmp_path)).collect()) == df.collect()


def test_write_preserves_session_max_concurrent_writers(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(config_key, "0")
    NUMBERS_TABLE.write(
        session.range(4).selectExpr("id", "id % 2 AS folder"), str(tmp_path)
    )
    assert session.conf.get(config_key) == "0"
