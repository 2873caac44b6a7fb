"""Small lakes and raw files for tests. All patients, facilities and corrupted values are synthetic."""

import csv
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardhouse.plans import schemas
from wardhouse.sources.csv_files import column_name

RAW_TABLES = (
    schemas.RAW_DISCHARGES,
    schemas.RAW_FACILITIES,
    schemas.RAW_INFECTIONS,
    schemas.FACILITY_CHANGES,
    schemas.DRG_CODE_BOOK,
    schemas.CODE_BOOK_EDITIONS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(table, rows, path):
    """Write dict rows to one Parquet file with the raw table's schema. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_lake(folder, **rows_by_table):
    """Write all raw tables and return the lake path. Tables with no rows provided are written empty."""
    for table in RAW_TABLES:
        write_rows(table, rows_by_table.get(table.name, []), table.under(str(folder)))
    return str(folder)


def create_dataframe(spark, table, rows):
    """Create a DataFrame from dict rows using the table's schema."""
    return spark.createDataFrame(
        [tuple(map(row.get, table.columns)) for row in rows], table.schema
    )


def write_csv(path, headers, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(headers)
        writer.writerows(
            [row.get(column_name(header)) for header in headers] for row in rows
        )
    return str(path)


def list_data_files(folder):
    """Return the relative paths of all Parquet part files under ``folder``."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


def make_discharge(batch_id=1, line_no=1, **fields):
    """Build a raw discharge record with valid defaults, overridden by ``fields``."""
    defaults = {
        "exported_at": datetime(2012, 5, 1),
        "facility_id": "1",
        "length_of_stay": "3",
        "discharge_year": "2012",
        "apr_drg_code": "7",
        "apr_mdc_code": "5",
        "apr_mdc_description": "Heart",
        schemas.SEVERITY: "2",
        "total_charges": "100.00",
        "total_costs": "40.00",
    }
    return {"batch_id": batch_id, "line_no": line_no, **defaults, **fields}


def make_facility_change(change_id, day_offset, facility_id, kind="upsert", **fields):
    changed_at = datetime(2012, 1, 1) + timedelta(days=day_offset)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_kind": kind,
        "facility_id": facility_id,
        **fields,
    }


def code_book(entries):
    """Serialize ``(DRG, description, MDC, type)`` entries as column-oriented JSON."""
    columns = zip(schemas.CODE_BOOK_FIELDS.values(), zip(*entries))
    return json.dumps({field: dict(enumerate(values)) for field, values in columns})


_IDS = ["1186", "7", "007", "12", "13", "14", "15", "16", "é", " 7"]
_NAMES = [
    "Oak General",
    "oak general ",
    "Oak Genral",
    "Clínica Sur",
    "Clinica Sur",
    'A "B", C\\',
    "x" * 300,
    "",
    None,
]
_AMOUNTS = [
    "0",
    "-0.01",
    "15000000",
    "15000000.01",
    "1.25e+04",
    " 8.10 ",
    "NaN",
    "Infinity",
    "-Infinity",
    "$1,200.50",
]


def _edge_case_discharges(rng):
    def sample_value(typical_values, edge_cases):
        return (
            rng.choice(typical_values)
            if rng.random() < 0.8
            else rng.choice([*edge_cases, "", None])
        )

    def sample_amount():
        return sample_value(
            ["100.00", "250.10", f"{rng.lognormvariate(6, 1.5):.2f}"], _AMOUNTS
        )

    rows = [
        {
            "batch_id": i // 4,
            "line_no": i % 4,
            "exported_at": datetime(2012, 1, 1)
            + timedelta(days=20 * rng.randrange(55), hours=rng.choice([0, 23])),
            "facility_id": sample_value(["1186"] * 5 + _IDS, ["99", "1186 "]),
            "facility_name": rng.choice(_NAMES),
            "age_group": sample_value(["0 to 17", "70 and up"], []),
            "gender": sample_value(["F", "M"], ["f"]),
            "race": sample_value(["Group A"], ["Group B"]),
            "length_of_stay": sample_value(
                ["0", "1", "2", "9"],
                ["120 +", "8.7", " 8 ", "-2", "3000000000", "2147483647"],
            ),
            "type_of_admission": sample_value(["Emergency", "Planned"], []),
            "discharge_year": sample_value(
                ["2010", "2011", "2013", "2014"], ["FY13", "2011.0", "-2147483648"]
            ),
            "apr_drg_code": sample_value(
                ["1", "001", "38", "0"], ["1234", "-5", "N/A", "956"]
            ),
            "apr_mdc_code": sample_value(["4", "04", "0", "25"], ["123"]),
            "apr_mdc_description": sample_value(["Lungs"], ["LUNGS", "Poumons é"]),
            schemas.SEVERITY: sample_value(["1", "4"], ["04", "4.0", "X"]),
            "apr_risk_of_mortality": sample_value(
                schemas.MORTALITY_RISKS, ["MINOR", " Major ", "Unknown"]
            ),
            "source_of_payment": sample_value(["Public plan", "Own pocket"], []),
            "total_charges": sample_amount(),
            "total_costs": sample_amount(),
        }
        for i in range(600)
    ]
    blank_row = {"batch_id": 999, "line_no": 1, "exported_at": datetime(2014, 7, 1)}
    missing_amounts_row = make_discharge(
        998, facility_id="17", apr_drg_code="2", total_charges="NaN", total_costs=None
    )
    return [
        *rows,
        blank_row,
        missing_amounts_row,
        *rng.sample(rows, 40),
        *[make_discharge(997, facility_id="7")] * 300,
    ]


def _edge_case_facility(rng):
    latitude, longitude = rng.choice(
        [
            (f"{38 + rng.random() / 200:.6f}", f"{-127 - rng.random() / 20:.6f}")
            for _ in range(8)
        ]
        + [
            ("38.5", "-127.5"),
            ("0", "0"),
            ("-127", "38"),
            ("NaN", "1"),
            ("38,01", ""),
            (None, None),
        ]
    )
    return {
        "facility_name": rng.choice(_NAMES),
        "description": rng.choice(
            [
                "Hospital",
                "Hospital",
                "HOSPITAL",
                "01",
                "A / B: 100%",
                "Clínica",
                "",
                None,
            ]
        ),
        "facility_latitude": latitude,
        "facility_longitude": longitude,
        "facility_zip_code": rng.choice(
            ["04100", "04101", "04100-1097", "41", "99999 ", "", None]
        ),
    }


def _edge_case_documents():
    valid_documents = [
        code_book(
            [
                (1, "One", 4, "M"),
                (38.0, "Reworded", "4", "P"),
                ("TBD", "", None, None),
                (1, "Again", 4, "M"),
            ]
        ),
        '{"DRG":{"10":"038","2":956,"0":0,"5":""},"Long Description":{"10":"a\\"\\u00e9","7":null},"MDC":{},"Type":{}}',
        '{ "DRG" : { "3" : 1234 } , "drg" : { "4" : 1 } }',
        '{"DRG":{},"Long Description":{},"MDC":{},"Type":{}}',
        "{}",
    ]
    return [
        *valid_documents,
        None,
        "",
        "[]",
        '{"DRG":{"0":1',
        '{"DRG":{"01":1}}',
        '{"DRG":{"0":true}}',
        '{"DRG":null}',
    ]


def edge_case_tables():
    """Build raw tables containing nulls, duplicate rows, duplicate keys, ties and malformed values."""
    rng = random.Random(7)
    parent_ids = {
        "7": "1186",
        "007": "7",
        "12": "13",
        "13": "12",
        "14": "13",
        "15": "15",
        "16": "404",
    }
    facilities = [
        {
            "facility_id": facility_id,
            "main_site_id": parent_ids.get(facility_id),
            **_edge_case_facility(rng),
        }
        for facility_id in [*_IDS, *_IDS[:5], "17", "", None, None]
    ]
    changes = [
        make_facility_change(
            change_id,
            20 * rng.randrange(10, 40),
            rng.choice(["1186"] * 4 + ["7", "12", "99", "", None]),
            rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            **_edge_case_facility(rng),
        )
        for change_id in range(60)
    ]
    infections = [
        {
            "facility_id": rng.choice([*_IDS[:3], "404", "", None]),
            "indicator_name": rng.choice(["Wound", "wound", "", None]),
            "report_year": rng.choice(["2010", "2011.0", "2019", "N/A"]),
            "infections_observed": rng.choice(["0", "2.0", "7", "-1", "<5", None]),
        }
        for _ in range(80)
    ]
    drg_entries = [
        (1, "One", 4.0, "M"),
        (38, "Pneumonia", 4, "P"),
        (38, None, 25, "M"),
        (0, "Nil", 0, None),
    ]
    return {
        "raw_discharges": _edge_case_discharges(rng),
        "raw_facilities": facilities + facilities[:3],
        "facility_changes": changes + changes[::4],
        "raw_infections": infections,
        "drg_code_book": [
            {"file_name": "a.json", "body": code_book(drg_entries)},
            {
                "file_name": "b.json",
                "body": code_book(
                    [(2, "Two", None, "M"), ("", "Uncoded", 1, "M"), drg_entries[0]]
                ),
            },
            {"file_name": "c.json", "body": '{"DRG":{"x":1}}'},
        ],
        "code_book_editions": [
            {
                "edition_id": edition_id,
                "issued_at": datetime(2013 - edition_id // 2, 1, 1),
                "body": body,
            }
            for edition_id, body in enumerate(_edge_case_documents())
        ],
    }
