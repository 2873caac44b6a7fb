"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import pytest

from tests import lakes
from tests.comparison import assert_same_rows
from tests.lakes import make_discharge, write_lake
from wardhouse.plans.code_books.queries import diff_code_books
from wardhouse.plans.exploration.summaries import facilities_by_costs
from wardhouse.plans.lake import Lake
from wardhouse.plans.quality import cost_reports, masking
from wardhouse.plans.quality.queries import discharge_drift
from wardhouse.plans.reports import queries as reports


def discharges(columns, *rows):
    return [
        make_discharge(1, line_no, **dict(zip(columns.split(), row)))
        for line_no, row in enumerate(rows)
    ]


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_facilities_are_sorted_by_costs_then_id_with_nulls_last(
    spark, tmp_path, many_partitions
):
    rows = [
        ("b", "5"),
        (None, "5"),
        ("z", "NaN"),
        ("a", "2"),
        ("a", "3"),
        ("c", "-1"),
        ("d", "10"),
        ("y", None),
    ]
    lake_dir = write_lake(
        tmp_path, raw_discharges=discharges("facility_id total_costs", *rows)
    )
    expected = [
        ("d", 10),
        ("a", 5),
        ("b", 5),
        (None, 5),
        ("c", -1),
        ("y", None),
        ("z", None),
    ]
    assert facilities_by_costs(spark, lake_dir).collect() == expected


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        (["5", "5", "5", "9"], [("3", 1, 9), ("10", 1, 5), ("2", 1, 5)]),
        (["5", "-1", None, "5"], [("3", 1, 5), (None, 1, 5), ("2", 1, -1)]),
    ],
)
def test_top_zip_codes_are_sorted_by_cost_descending_then_zip_code(
    spark, tmp_path, costs, expected
):
    lake_dir = write_lake(
        tmp_path,
        raw_discharges=discharges("facility_id total_costs", *zip("abcd", costs)),
        raw_facilities=make_records(
            "facility_id facility_zip_code", *zip("abcd", [None, "2", "10", "3"])
        ),
    )
    assert reports.top_zip_codes_by_cost(spark, lake_dir).collect() == expected


def test_prevalent_drgs_are_sorted_by_facility_name_descending_then_id(
    spark, tmp_path, many_partitions
):
    lake_dir = write_lake(
        tmp_path,
        raw_discharges=discharges(
            "facility_id apr_drg_code", "a2", "a1", "b2", "b2", "b1", "c1", "d2"
        ),
        raw_facilities=make_records(
            "facility_id facility_name", *zip("abcd", ["Oak", "Oak", None, "elm"])
        ),
        drg_code_book=[
            {"body": lakes.code_book([(1, "One", 5, "M"), (2, "Two", 5, "M")])}
        ],
    )
    expected = [
        ("elm", "002", "Two", 1),
        ("Oak", "001", "One", 1),
        ("Oak", "002", "Two", 2),
        (None, "001", "One", 1),
    ]
    assert (
        reports.most_prevalent_drg_per_facility(spark, lake_dir).collect() == expected
    )


def test_case_mix_index(spark, tmp_path):
    # Mean cost is 20 for DRG 1, 100 for DRG 2 and 40 across the four valid cases, giving weights of 0.5 and 2.5.
    rows = [
        ("a", "1", "10"),
        ("a", "1", "20"),
        ("b", "1", "30"),
        ("b", "2", "100"),
        ("b", "2", "0"),
        (None, "2", "7"),
    ]
    lake_dir = write_lake(
        tmp_path,
        raw_discharges=discharges("facility_id apr_drg_code total_costs", *rows),
    )
    expected = [("a", 2, 0.5, 15.0, 30.0), ("b", 2, 1.5, 65.0, 65 / 1.5)]
    assert_same_rows(reports.case_mix_index(spark, lake_dir).collect(), expected)


def test_drg_relative_weights(spark, tmp_path):
    # Facility a's charges have a 1:3 ratio; the much more expensive b has only DRG 1. DRG 1's weight w is 3/4 after
    # one iteration. Each later iteration maps w to (w + (3 - w) / 4) / 2, converging to 3/5 at a rate of 3/8.
    rows = [("a", "1", "10"), ("a", "2", "30"), ("b", "1", "9000")]
    lake_dir = write_lake(
        tmp_path,
        raw_discharges=discharges("facility_id apr_drg_code total_charges", *rows),
    )
    weight = 3 / 5 + (3 / 4 - 3 / 5) * (3 / 8) ** 9
    expected = [("001", 2, weight), ("002", 1, 3 - 2 * weight)]
    assert_same_rows(reports.drg_relative_weights(spark, lake_dir).collect(), expected)


def test_cost_concentration(spark, tmp_path):
    # Of 11 positive-cost cases, the top 1% rounds up to one case and the top 10% to two.
    # For the Gini coefficient, ten pairs differ by 89 and each is counted in both orders.
    rows = [("90",), *[("1",)] * 10, ("0",), ("-5",)]
    lake_dir = write_lake(tmp_path, raw_discharges=discharges("total_costs", *rows))
    expected = [(2012, 11, 0.9, 0.91, 20 * 89 / (2 * 11 * 100))]
    assert_same_rows(reports.cost_concentration(spark, lake_dir).collect(), expected)


def test_diff_code_books(spark, tmp_path):
    master = [(code, f"DRG {code}", 5, "M") for code in range(1, 8)]
    edition = [
        *master[:3],
        (3, "Reworded", 5, "M"),
        (4, "DRG 4", 6, "M"),
        (5, "DRG 5", 5, None),
        (900, "New", 5, "M"),
    ]
    bodies = [lakes.code_book([*edition, ("TBD", "No code", 5, "M")]), "{}", '{"DRG":']
    lake_dir = write_lake(
        tmp_path,
        drg_code_book=[{"body": lakes.code_book(master)}],
        code_book_editions=[
            {"edition_id": edition_id, "body": body}
            for edition_id, body in enumerate(bodies)
        ],
    )
    assert_same_rows(
        diff_code_books(spark, lake_dir).collect(), [(0, 2, 3, 1, 2), (1, 0, 0, 0, 7)]
    )


def test_charge_ranking_handles_extreme_values(spark, tmp_path):
    rows = [("1e307",), ("2e307",), ("-1e307",), ("Infinity",), ("0",), ("-0",)]
    lake_dir = write_lake(tmp_path, raw_discharges=discharges("total_charges", *rows))
    ranked_df = reports.rank_discharges_by_charges(spark, lake_dir).orderBy("line_no")
    assert [row.charge_rank for row in ranked_df.collect()] == [2, 1, 5, None, 3, 3]


def test_discharge_drift(spark, tmp_path):
    baseline_rows = [
        ("2010", "F", "1"),
        ("2010", "F", "2"),
        ("2010", "F", "3"),
        ("2010", "M", "4"),
    ]
    current_rows = [
        ("2011", "M", "3"),
        ("2011", "f", "9"),
        ("2011", "M", "NaN"),
        ("2011", "", ""),
    ]
    rows = discharges(
        "discharge_year gender total_costs",
        *baseline_rows,
        *current_rows,
        ("2013", "F", "1"),
        (None, "F", "1"),
    )
    lake_dir = write_lake(tmp_path, raw_discharges=rows)
    drift = {row.column_name: row for row in discharge_drift(spark, lake_dir).collect()}
    assert len(drift) == 11
    assert drift["gender"] == (2011, "gender", 0.25, 0, pytest.approx(0.75))
    assert drift["total_costs"] == (2011, "total_costs", 0.5, 0, 0.5)
    assert drift["race"] == (2011, "race", 1, 1, None)
    assert drift["days_of_stay"].distance == 0


def test_rows_are_published_at_lowest_mask_level_satisfying_k_anonymity(
    spark, tmp_path
):
    def make_rows(*quasi_identifier_values):
        return discharges(" ".join(masking.QUASI_IDENTIFIERS), *quasi_identifier_values)

    rows = make_rows(
        "rFa11", "rFa11", "sFa11", "tFa11", "rMa11", "rMb11", "rFa21", "rFa31", "rFa12"
    )
    lake_dir = write_lake(tmp_path, raw_discharges=rows + rows[-1:])
    extract = masking.publish_masked_extract(
        Lake(spark, lake_dir).lines, str(tmp_path / "extract"), min_lines=2
    )
    assert (extract.released, extract.withheld) == ([2, 2, 0, 2, 2], 1)
    expected = [
        (0, *"rFa1", 1),
        (1, None, *"Fa1", 1),
        (3, None, None, None, "1", 1),
        (4, None, None, None, None, 1),
    ]
    assert_same_rows(
        extract.rows.select("mask_level", *masking.QUASI_IDENTIFIERS).collect(),
        expected * 2,
    )


def test_load_cost_reports_keeps_latest_reports_and_rejects_invalid_records(
    spark, tmp_path
):
    header = ",".join(cost_reports.COST_REPORT_HEADERS)
    (tmp_path / "9-a.csv").write_text(
        f"{header}\n1,2012,Ward,5,1000\n1,2012,,1,20\n2,2012,Lab,x,0.004\n,2012,,,1\n"
    )
    (tmp_path / "10-b.csv").write_text(
        f"{header}\n1,2012,Ward,6,500\n1,2012.0,Ward,7,140\n1,2012,Ward,8,NaN\n1,FY12\n"
    )
    lake_dir = write_lake(
        tmp_path,
        raw_discharges=discharges("discharge_year", ["2012"], ["2012"], ["2013"], [""]),
    )
    cost_reports_df = cost_reports.load_cost_reports(
        spark, f"{tmp_path}/*.csv", lake_dir
    )
    assert_same_rows(
        cost_reports.reconcile_cost_reports(
            cost_reports_df, Lake(spark, lake_dir).discharges
        ).collect(),
        [
            ("1", 2012, 2, 8, 160.0, 2, 80.0, 0.5),
            ("1", 2013, 0, None, None, 1, 40.0, None),
            ("2", 2012, 1, None, 0.004, 0, None, None),
        ],
    )
    rejected_df = (
        Lake(spark, lake_dir)
        .read(cost_reports.REJECTED_COST_REPORT)
        .select("file_id", "reason")
    )
    assert_same_rows(
        rejected_df.collect(),
        [(9, "no facility id"), (10, "no finite amount"), (10, "no year")],
    )
