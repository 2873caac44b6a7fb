"""Round-trip tests for readers and writers using real files. Malformed inputs are synthetic."""

import csv
import gzip
import io
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from wardhouse.sources import folders, landing, scratch
from wardhouse.sources.bucketed import BucketedTable
from wardhouse.sources.csv_files import read_first_lines, scan_csv, scan_mixed_csv
from wardhouse.sources.json_files import report_malformed_documents, scan_json
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.tables import Table

ITEMS_TABLE = Table("items", {"kind": "string", "number": "int"}, ("kind",))


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEMS_TABLE.schema)


def test_scan_csv_handles_quotes_and_ragged_records(spark, tmp_path):
    text = 'A b,C\r\n"x ""y"", z", 007 \r\n\r\nback\\slash,""\r\nshort\r\n1,2,surplus\r\n#3,é'
    df = scan_csv(spark, write_files(tmp_path, {"a.csv": text}))
    assert df.dtypes == [("A b", "string"), ("C", "string")]
    expected = [
        ('x "y", z', " 007 "),
        ("back\\slash", None),
        ("short", None),
        ("1", "2"),
        ("#3", "é"),
    ]
    assert_same_rows(df.collect(), expected)


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "A,B\n1,2\n", "b.csv": "B,A\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, input_dir).collect()


@pytest.mark.parametrize("whole_file_bytes", [0, 15, 1000])
def test_scan_landed_csv_uses_per_file_headers(spark, tmp_path, whole_file_bytes):
    files = {
        "1-a.csv": "A,B\n1,2\nA,B\n,\n1,2,3",
        "2-b c+%.csv": '\r\n"Other, ""quoted""",B,A\r\n9,2,1\r\n9\r\n',
        "3-c.csv": "B\n2,surplus\n",
        "4-header.csv": "A,B",
        "5-empty.csv": "",
        "6-foreign.csv": "a,b\nA,B\n",
        "7-marks.csv": '\ufeffA,B\r\nbare\rreturn,"in\rquotes"\r\n\\,\0',
    }
    df = landing.scan_landed_csv(
        spark,
        write_files(tmp_path, files),
        ["A", "B"],
        whole_file_bytes=whole_file_bytes,
    )
    first_file_rows = [(1, "1", "2"), (1, "A", "B"), (1, None, None), (1, "1", "2")]
    last_file_rows = [(7, "bare\rreturn", "in\rquotes"), (7, "\\", "\0")]
    assert_same_rows(
        df.collect(),
        [
            *first_file_rows,
            (2, "1", "2"),
            (2, None, None),
            (3, None, "2"),
            (6, None, None),
            *last_file_rows,
        ],
    )


def test_csv_round_trip_preserves_special_characters_and_long_fields(spark, tmp_path):
    fields = [
        '"',
        '""',
        '"a"',
        'a"',
        '",',
        ',"',
        '\\"',
        '\\",\\',
        "\\",
        ' "a" ',
        " ",
        "#",
        "'",
        "😀",
        "x" * 70_000,
    ]
    records = [(a, b) for a in fields for b in fields]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("A", "B"), *records])
    input_dir = write_files(tmp_path, {"a.csv": buffer.getvalue()})
    assert_same_rows(scan_mixed_csv(spark, input_dir, ["A", "B"]).collect(), records)
    assert_same_rows(
        scan_mixed_csv(spark, input_dir, ["A", "B"], whole_file_bytes=0).collect(),
        records,
    )
    assert_same_rows(scan_csv(spark, input_dir, multiLine=True).collect(), records)


def test_scan_mixed_csv_splits_large_file_across_tasks(
    spark, tmp_path, configure, many_partitions
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    input_dir = write_files(
        tmp_path, {"a.csv": "B,A\n" + "".join(f"x,{i}\n" for i in range(2000))}
    )
    rows = (
        scan_mixed_csv(
            spark, input_dir, ["A"], with_position=True, whole_file_bytes=1000
        )
        .orderBy("position")
        .collect()
    )
    assert [int(row.a) for row in rows] == list(range(2000))
    assert len({row.position[0] for row in rows}) > 10


def test_small_files_are_read_in_one_pass(spark, tmp_path, capsys):
    scan_mixed_csv(
        spark,
        write_files(tmp_path, {"a.csv": "A,B\n1,2\n", "b.csv": "B,A\n2,1\n"}),
        ["A"],
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Sort" not in plan and "Exchange" not in plan


def test_read_first_lines_does_not_scan_entire_file(spark, tmp_path):
    # Truncate the gzip file so that reading it to the end would fail.
    compressed = gzip.compress(
        b"\r\nA,B\n" + b"".join(b"%d,x\n" % i for i in range(1_000_000)), 1
    )
    (tmp_path / "a.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    (tmp_path / "b.csv").write_text("B,A\n1,2\n")
    assert sorted(
        row.value for row in read_first_lines(spark, str(tmp_path)).collect()
    ) == ["A,B", "B,A"]


def test_scan_auto_infers_format_and_schema(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv": "Id,Avg. Cost,Note,Blank\n 7,1.5,x,\n+8,2,9,\n",
            "b.json": '{"Code":{"0":"38","10":1},"Avg. Cost":{"0":38.0},"Note":{"2":"x"}}',
        },
    )
    csv_df, json_df = (
        landing.scan_auto(spark, str(tmp_path / name)) for name in ("a.csv", "b.json")
    )
    assert csv_df.dtypes == [
        ("Id", "bigint"),
        ("Avg. Cost", "double"),
        ("Note", "string"),
        ("Blank", "string"),
    ]
    assert_same_rows(csv_df.collect(), [(7, 1.5, "x", None), (8, 2.0, "9", None)])
    assert json_df.dtypes == [
        ("Avg. Cost", "double"),
        ("Code", "bigint"),
        ("Note", "string"),
    ]
    assert_same_rows(
        json_df.collect(), [(38.0, 38, None), (None, 1, None), (None, None, "x")]
    )


def test_describe_columns_profiles_landing_directory(spark, tmp_path):
    files = {
        "costs/1-a.csv": f"Id,Big\n1,{2**63}\n2,,surplus\n",
        "costs/2-b.csv": "Note,Id\nN/A,3\n",
        "costs/3-c.csv": "Unused",
        "code books/4-d.json": '{"DRG":{"0":"38","1":null,"2":""},"MDC":{"0":4.0},"Type":{}}',
        "code books/5-e.json": '{"Lost":{"0":1',
    }
    assert_same_rows(
        landing.describe_columns(spark, write_files(tmp_path, files)).collect(),
        [
            ("costs", "Id", "bigint", 3),
            ("costs", "Big", "double", 1),
            ("costs", "Note", "string", 1),
            ("costs", "Unused", "string", 0),
            ("code books", "DRG", "bigint", 1),
            ("code books", "MDC", "double", 1),
            ("code books", "Type", "string", 0),
        ],
    )


def test_malformed_documents_are_saved_and_logged(spark, tmp_path, caplog):
    documents_df = scan_json(
        spark, write_files(tmp_path / "in", {"a.json": '{"a":{}}\n\n{"a":\n'})
    )
    assert report_malformed_documents(documents_df, str(tmp_path / "rejected")) == 1
    assert [
        row.body for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
    ] == ['{"a":']
    assert "Skipped 1 JSON document" in caplog.text


def test_partition_values_round_trip(spark, tmp_path):
    rows = list(
        zip(
            ["01", "1", "A / B: c", "%41", " x ", "Clínica", "..", "a=b", None],
            range(9),
        )
    )
    stored_df = ITEMS_TABLE.replace(items(spark, *rows), str(tmp_path / "items"))
    assert stored_df.columns == ["kind", "number"]
    assert_same_rows(stored_df.collect(), rows)


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "items")
    ITEMS_TABLE.replace(items(spark, ("old", 1)), path)
    assert_same_rows(
        ITEMS_TABLE.replace(items(spark, ("new", 2)), path).collect(), [("new", 2)]
    )
    assert ITEMS_TABLE.replace(items(spark), path).collect() == []


@pytest.mark.parametrize("target", ["", "raw", "raw/part-0.csv"])
def test_replace_rejects_path_with_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"raw/part-0.csv": "A\n1\n"})
    with pytest.raises(FileExistsError):
        ITEMS_TABLE.replace(items(spark), str(tmp_path / target))
    assert (tmp_path / "raw" / "part-0.csv").exists()


@pytest.mark.parametrize(
    "name", ["kind=a/a.csv", "year=2010/a.csv", "year=2010/part-0.parquet"]
)
def test_replace_rejects_unrelated_partition_directories(spark, tmp_path, name):
    with pytest.raises(FileExistsError):
        ITEMS_TABLE.replace(
            items(spark), write_files(tmp_path / "raw [1]", {name: "A\n1\n"})
        )
    assert (tmp_path / "raw [1]" / name).exists()


def test_append_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    path = tmp_path / "items"
    ITEMS_TABLE.replace(items(spark, ("a", 1)), str(tmp_path / "killed"))
    shutil.copytree(
        tmp_path / "killed",
        path / "_temporary" / "0" / "task_202001010000_0001_m_000000",
    )
    ITEMS_TABLE.append(items(spark, ("a", 1)), str(path))
    assert_same_rows(ITEMS_TABLE.read(spark, str(path)).collect(), [("a", 1)])


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    table = PublishedTable(ITEMS_TABLE, str(tmp_path / "items"))
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    for number in range(3):
        table.publish(table.together_with(items(spark, ("a", number))))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            items(spark, ("b", 9)).selectExpr(
                "kind", "int(raise_error('disk full')) AS number"
            )
        )
    assert_same_rows(table.read(spark).collect(), [("a", 0), ("a", 1), ("a", 2)])
    assert_same_rows(table.publish(items(spark, ("c", 3))).collect(), [("c", 3)])


def test_interrupted_merge_leaves_buckets_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    def merge(num_buckets, *rows):
        BucketedTable(ITEMS_TABLE, str(tmp_path), "kind", num_buckets).merge(
            items(spark, *rows), lambda old, new: old.union(new)
        )

    merge(4, ("a", 1), ("b", 1), (None, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_marker", raise_interrupted)
        merge(4, *[(kind, 2) for kind in "abcdefgh"])
    merge(7, ("a", 3))
    stored_df = BucketedTable(ITEMS_TABLE, str(tmp_path), "kind").read(spark)
    assert_same_rows(stored_df.collect(), [("a", 1), ("a", 3), ("b", 1), (None, 1)])


@pytest.mark.parametrize("is_set", [True, False])
def test_scratch_path_has_uri_scheme_and_uses_checkpoint_dir_if_set(
    spark, tmp_path, monkeypatch, is_set
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.no.such.setting")
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: str(tmp_path / "shared") if is_set else None,
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert scratch.new_scratch_path(spark, "step").startswith(
        f"file:{tmp_path}/shared/" if is_set else "file:/"
    )


def test_materialize_result_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0]

    assert scratch.materialize_result(spark, compute).count() == 3
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
