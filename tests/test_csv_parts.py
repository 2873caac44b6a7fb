"""Test that a large multiline CSV file is parsed in parallel and yields the same rows as an unsplit read."""

import csv
import io

import pytest

from tests.comparison import assert_same_rows
from tests.lakes import make_discharge
from tests.task_metrics import collect_task_metrics
from wardhouse.plans import schemas
from wardhouse.plans.star import loads, refresh
from wardhouse.sources import csv_parts
from wardhouse.sources.csv_files import DIALECT, column_name, scan_csv

NUM_ROWS = 100
FIELDS = [
    "plain",
    "two\nlines",
    "two\r\nlines",
    '"',
    '"\n"',
    "\n\n",
    ',"\n,',
    "cr\r",
    "😀\\",
    "A,B\n" * 30,
]


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(csv_parts, "LARGE_FILE_BYTES", 2000)
    monkeypatch.setattr(csv_parts, "PART_BYTES", 1000)


def to_csv_bytes(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue().encode()


@pytest.fixture
def export(tmp_path):
    rows = [make_discharge(1, line_no, race="a\nb") for line_no in range(NUM_ROWS)]
    records = [
        [row.get(column_name(header)) for header in schemas.DISCHARGE_HEADERS]
        for row in rows
    ]
    (tmp_path / "export.csv").write_bytes(
        to_csv_bytes([schemas.DISCHARGE_HEADERS, *records])
    )
    return str(tmp_path / "export.csv")


@pytest.fixture
def raw_files(tmp_path, export):
    (tmp_path / "register.csv").write_bytes(
        to_csv_bytes([schemas.REGISTER_HEADERS, ["1"]])
    )
    (tmp_path / "book.json").write_text(
        '{"DRG":{"0":7},"Long Description":{"0":"a"},"MDC":{"0":1},"Type":{"0":"M"}}'
    )
    return refresh.RawFiles(
        export,
        str(tmp_path / "register.csv"),
        str(tmp_path / "book.json"),
        {"multiLine": True},
    )


@pytest.mark.parametrize(
    "ending, options", [("\n", {}), ("\r\n", {}), ("\n", {"lineSep": "\n"})]
)
def test_split_read_matches_unsplit_read(spark, tmp_path, ending, options):
    pairs = [(left, right) for left in FIELDS for right in FIELDS]
    csv_bytes = to_csv_bytes(
        [
            ("A", "B"),
            *pairs,
            ("over many splits\n" * 300, "x" * 2500),
            (),
            ("A", "B"),
            ("short",),
        ],
        ending,
    )
    (tmp_path / "large 1%.csv").write_bytes("\ufeff".encode() + csv_bytes.rstrip())
    (tmp_path / "small.csv").write_bytes(to_csv_bytes([("A", "B"), pairs[1]], ending))
    # Synthetic edge case: a stray quote inside an unquoted field.
    (tmp_path / "stray.csv").write_bytes(csv_bytes.replace(b"plain", b'5" pipe', 1))
    expected_df = spark.read.options(
        **DIALECT, **options, header=True, multiLine=True
    ).csv(str(tmp_path))
    result_df = scan_csv(spark, str(tmp_path), multiLine=True, **options)
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df.collect(), expected_df.collect())
    split_files, _ = csv_parts.split_large_files(spark, str(tmp_path))
    assert ["/large" in file for file in split_files] == [True]


def test_rejects_large_file_with_mismatched_header(spark, tmp_path):
    for name, header in {"a.csv": "AB", "b.csv": "BA"}.items():
        (tmp_path / name).write_bytes(to_csv_bytes([header, *[(1, 2)] * 600]))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), multiLine=True).collect()


def test_fact_load_splits_large_export_across_tasks(spark, tmp_path, export):
    target = str(tmp_path / "facts")
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: loads.build_discharge(spark, export, target, multiLine=True),
    )
    assert [fact.race for fact in schemas.DISCHARGE.read(spark, target).collect()] == [
        "a\nb"
    ] * NUM_ROWS
    assert max(task.rows_read for task in tasks) < NUM_ROWS / 2


def test_mdc_code_load_splits_large_export_across_tasks(spark, tmp_path, export):
    target = str(tmp_path / "codes")
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: loads.build_mdc_codes(spark, export, target, multiLine=True),
    )
    assert schemas.APR_MDC_CODE.read(spark, target).count() == 1
    assert max(task.rows_read for task in tasks) < NUM_ROWS / 2


def test_refresh_splits_large_export_across_tasks(spark, tmp_path, raw_files):
    root = str(tmp_path / "star")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: refresh.refresh_star(spark, raw_files, root)
    )
    assert (
        schemas.DISCHARGE.read(spark, schemas.DISCHARGE.under(root)).count() == NUM_ROWS
    )
    assert max(task.rows_read for task in tasks) < NUM_ROWS / 2


def test_resumed_refresh_splits_large_export_across_tasks(spark, tmp_path, raw_files):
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
    assert (
        schemas.DISCHARGE.read(spark, schemas.DISCHARGE.under(root)).count() == NUM_ROWS
    )
    assert max(task.rows_read for task in tasks) < NUM_ROWS / 2
