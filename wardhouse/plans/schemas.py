"""Schemas for the lake's raw tables and the star schema built from them.

A DRG is a diagnosis-related group; an MDC is the major diagnostic category that it belongs to.
"""

from collections.abc import Iterable

from wardhouse.sources.csv_files import column_name
from wardhouse.sources.tables import Table

# Headers of the source CSV files, in their usual order.
DISCHARGE_HEADERS = (
    "Facility ID",
    "Facility Name",
    "Age Group",
    "Gender",
    "Race",
    "Length of Stay",
    "Type of Admission",
    "Discharge Year",
    "APR DRG Code",
    "APR MDC Code",
    "APR MDC Description",
    "APR Severity of Illness Code",
    "APR Risk of Mortality",
    "Source of Payment",
    "Total Charges",
    "Total Costs",
)
FACILITY_HEADERS = (
    "Facility ID",
    "Facility Name",
    "Description",
    "Facility Latitude",
    "Facility Longitude",
    "Facility Zip Code",
)
REGISTER_HEADERS = (
    *FACILITY_HEADERS,
    "Facility Address",
    "Facility City",
    "Main Site ID",
    "Operator Name",
)
INFECTION_HEADERS = (
    "Facility ID",
    "Hospital Name",
    "Indicator Name",
    "Report Year",
    "Infections Observed",
    "Cases at Risk",
)

# Maps code book column names to their JSON field names.
CODE_BOOK_FIELDS = {
    "drg": "DRG",
    "long_description": "Long Description",
    "mdc": "MDC",
    "drg_type": "Type",
}

# Zero-padded code widths, and mortality risk levels in ascending order.
DRG_WIDTH = 3
MDC_WIDTH = 2
MORTALITY_RISKS = ("Minor", "Moderate", "Major", "Extreme")

SEVERITY = "apr_severity_of_illness_code"

# Composite key of an exported line. Rows with the same batch ID and line number are duplicates.
LINE_KEY = {"batch_id": "bigint", "line_no": "bigint"}


def _text_columns(headers: Iterable[str]) -> dict[str, str]:
    return {column_name(header): "string" for header in headers}


RAW_DISCHARGES = Table(
    "raw_discharges",
    {**LINE_KEY, "exported_at": "timestamp_ntz", **_text_columns(DISCHARGE_HEADERS)},
)
RAW_FACILITIES = Table("raw_facilities", _text_columns(REGISTER_HEADERS))
RAW_INFECTIONS = Table("raw_infections", _text_columns(INFECTION_HEADERS))
FACILITY_CHANGES = Table(
    "facility_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **_text_columns(FACILITY_HEADERS),
    },
)
DRG_CODE_BOOK = Table("drg_code_book", {"file_name": "string", "body": "string"})
CODE_BOOK_EDITIONS = Table(
    "code_book_editions",
    {"edition_id": "bigint", "issued_at": "timestamp_ntz", "body": "string"},
)

DISCHARGE = Table(
    "discharge",
    {
        "facility_id": "string",
        "age_group": "string",
        "gender": "string",
        "race": "string",
        "days_of_stay": "int",
        "discharge_year": "int",
        "apr_drg_code": "string",
        "apr_mdc_code": "string",
        SEVERITY: "int",
        "apr_risk_of_mortality": "string",
        "total_charges": "double",
        "total_costs": "double",
    },
    partition_by=(SEVERITY,),
)
MEDICAL_FACILITY = Table(
    "medical_facility",
    {
        "id": "string",
        "name": "string",
        "description": "string",
        "latitude": "double",
        "longitude": "double",
        "zip_code": "string",
    },
    partition_by=("description",),
)
APR_DRG_CODE = Table(
    "apr_drg_code",
    {"code": "string", "description": "string", "mdc_code": "string", "type": "string"},
)
APR_MDC_CODE = Table("apr_mdc_code", {"code": "string", "description": "string"})

STAR_TABLES = (DISCHARGE, MEDICAL_FACILITY, APR_DRG_CODE, APR_MDC_CODE)

# The fact table with each row's line key, for incremental loads.
DISCHARGE_LINES = Table(
    "discharge_lines", {**LINE_KEY, **DISCHARGE.columns}, DISCHARGE.partition_by
)

INFECTION = Table(
    "infection",
    {
        **RAW_INFECTIONS.columns,
        "report_year": "int",
        "infections_observed": "int",
        "cases_at_risk": "int",
    },
)
