"""Test the CLI end to end, covering arguments, output files and exit codes."""

import shutil

import pytest

from tests import lakes
from wardhouse.cli import main
from wardhouse.plans import schemas
from wardhouse.plans.star.rules import DRG_COUNT, MDC_COUNT

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def clean_files(tmp_path):
    """Write synthetic discharge, facility register and code book files that pass all nine data quality rules."""
    rows = [lakes.make_discharge(apr_mdc_code=str(code)) for code in range(MDC_COUNT)]
    (tmp_path / "book.json").write_text(
        lakes.code_book([(code, f"DRG {code}", 5, "M") for code in range(DRG_COUNT)])
    )
    facility_rows = [{"facility_id": "1", "facility_zip_code": "04100"}]
    return (
        lakes.write_csv(tmp_path / "discharges.csv", schemas.DISCHARGE_HEADERS, rows),
        lakes.write_csv(
            tmp_path / "facilities.csv", schemas.REGISTER_HEADERS, facility_rows
        ),
        str(tmp_path / "book.json"),
    )


def test_valid_refresh_builds_queryable_star_schema(clean_files, tmp_path, capsys):
    root = str(tmp_path / "star")
    assert main(["refresh-star", *clean_files, root]) == 0
    assert main(["query", "top_zip_codes_by_cost", root]) == 0
    assert "1040.0" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                root,
                "SELECT max(description) FROM discharge JOIN apr_drg_code ON apr_drg_code = code",
            ]
        )
        == 0
    )
    assert "DRG 7" in capsys.readouterr().out


def test_refresh_with_invalid_data_reports_all_rules_before_failing(
    clean_files, tmp_path, capsys, caplog
):
    lakes.write_csv(
        clean_files[0],
        schemas.DISCHARGE_HEADERS,
        [lakes.make_discharge(total_costs="-1")],
    )
    root = str(tmp_path / "star")
    assert main(["refresh-star", *clean_files, root, "--run-id", "today"]) == 1
    assert (
        caplog.text.count("observed") == 9
        and "2 of 9 rules failed" in capsys.readouterr().err
    )
    assert (
        main(["check-code-tables", root]) == main(["check-discharge-table", root]) == 1
    )


def test_load_and_check_commands_run_individually(clean_files, tmp_path):
    discharges_path, facilities_path, code_book_path = clean_files
    root = str(tmp_path / "star")
    commands = [
        [
            "build-discharge",
            discharges_path,
            schemas.DISCHARGE.under(root),
            "--multiline",
            "--compact",
        ],
        ["build-facility", facilities_path, schemas.MEDICAL_FACILITY.under(root)],
        ["build-drg-codes", code_book_path, schemas.APR_DRG_CODE.under(root)],
        ["build-mdc-codes", discharges_path, schemas.APR_MDC_CODE.under(root)],
        ["check-code-tables", root],
        ["check-discharge-table", root],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)


def test_raw_files_can_be_counted_and_previewed(clean_files, capsys):
    main(["census", *clean_files])
    assert f"|{MDC_COUNT + 1 + DRG_COUNT} " in capsys.readouterr().out
    main(["preview", clean_files[2], "--where", "DRG = 38"])
    assert "DRG 38" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "query orphan_keys {lake} --output {out}",
        "publish-wide-table {lake} {out}",
        "rank-discharges {lake} {out}",
        "quarantine-discharges {lake} {out}",
        "publish-checked-batches {lake} {out}",
        "publish-masked-extract {lake} {out}",
        "append-new-discharges {lake} {out} 1",
        "reload-late-years {lake} {out} --since 2014-07-01",
        "upsert-facilities {lake} {out}",
        "facility-history {lake} {out}",
        "merge-code-books {lake} {out}",
        "train long-stay {lake} {work}/model; score long-stay {lake} {work}/model {out}",
        "stream discharge-load {work}/landing {work}/progress {work}/facts; repartition-discharges {work}/facts {out}",
        "stream-zip-code-costs {lake} {work}/landing {work}/progress {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_job_writes_output(command, small_lake, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(schemas.RAW_DISCHARGES.under(small_lake), tmp_path / "landing")
    for step in command.split(";"):
        assert (
            main(
                [
                    arg.format(lake=small_lake, work=tmp_path, out=tmp_path / "out")
                    for arg in step.split()
                ]
            )
            == 0
        )
    assert lakes.list_data_files(tmp_path / "out")
