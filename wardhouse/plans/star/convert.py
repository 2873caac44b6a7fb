"""Transformations from raw string columns to typed tables.

Rows are neither filtered nor deduplicated unless stated otherwise. ``keep`` lists passthrough
columns, which are placed before the target table's columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import (
    blank_to_null,
    integer_text,
    to_double,
    to_int,
    zero_pad,
)
from wardhouse.operators.execution import compute_once
from wardhouse.operators.reshape import columnar_json_to_rows
from wardhouse.plans.schemas import (
    CODE_BOOK_FIELDS,
    DRG_WIDTH,
    MDC_WIDTH,
    MORTALITY_RISKS,
    SEVERITY,
)


def _alias_columns(**columns: Column) -> tuple[Column, ...]:
    return tuple(column.alias(name) for name, column in columns.items())


# Cached because nearly every job uses these expressions, and building each takes many JVM calls.
@cache
def _discharge_columns() -> tuple[Column, ...]:
    return _alias_columns(
        facility_id=blank_to_null(F.col("facility_id")),
        age_group=blank_to_null(F.col("age_group")),
        gender=blank_to_null(F.col("gender")),
        race=blank_to_null(F.col("race")),
        days_of_stay=to_int(F.col("length_of_stay")),
        discharge_year=to_int(F.col("discharge_year")),
        apr_drg_code=zero_pad(F.col("apr_drg_code"), DRG_WIDTH),
        apr_mdc_code=zero_pad(F.col("apr_mdc_code"), MDC_WIDTH),
        apr_severity_of_illness_code=to_int(F.col(SEVERITY)),
        apr_risk_of_mortality=blank_to_null(F.col("apr_risk_of_mortality")),
        total_charges=to_double(F.col("total_charges")),
        total_costs=to_double(F.col("total_costs")),
    )


@cache
def _facility_columns() -> tuple[Column, ...]:
    return _alias_columns(
        id=blank_to_null(F.col("facility_id")),
        name=blank_to_null(F.col("facility_name")),
        description=blank_to_null(F.col("description")),
        latitude=to_double(F.col("facility_latitude")),
        longitude=to_double(F.col("facility_longitude")),
        zip_code=blank_to_null(F.col("facility_zip_code")),
    )


def to_discharges(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Build the fact table. Empty strings and malformed numbers become null, and codes are zero-padded."""
    return raw.select(*keep, *_discharge_columns())


def to_facilities(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Build the facility dimension. Duplicate IDs in the register are preserved."""
    return raw.select(*keep, *_facility_columns())


def to_drg_codes(documents: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Build the DRG dimension with one row per entry of each valid code book. ``keep`` may include ``row_index``.

    Codes are padded to fixed widths, so a key does not depend on the other codes in its file.
    """
    entries = columnar_json_to_rows(documents, CODE_BOOK_FIELDS)
    normalized = entries.withColumns(
        {name: integer_text(F.col(name)) for name in ("drg", "mdc")}
    )
    return compute_once(normalized).select(
        *keep,
        *_alias_columns(
            code=zero_pad(F.col("drg"), DRG_WIDTH),
            description=F.col("long_description"),
            mdc_code=zero_pad(F.col("mdc"), MDC_WIDTH),
            type=F.col("drg_type"),
        ),
    )


def mdc_labels(raw: DataFrame) -> DataFrame:
    """Select the zero-padded MDC ``code`` and its ``description`` from each raw discharge."""
    return raw.select(
        *_alias_columns(
            code=zero_pad(F.col("apr_mdc_code"), MDC_WIDTH),
            description=blank_to_null(F.col("apr_mdc_description")),
        )
    )


def to_mdc_codes(raw: DataFrame) -> DataFrame:
    """Build the MDC dimension from distinct (code, description) pairs. A code may have multiple rows."""
    return mdc_labels(raw).distinct()


def to_facility_changes(raw: DataFrame) -> DataFrame:
    """Convert the change feed to facility records with a ``deleted`` flag, dropping rows without a facility ID."""
    is_deleted = F.expr("change_kind <=> 'delete' AS deleted")
    return to_facilities(
        raw.filter("facility_id <> ''"), keep=["change_id", "changed_at", is_deleted]
    )


def to_infections(raw: DataFrame) -> DataFrame:
    """Convert infection reports to typed columns. Suppressed values such as ``<5`` become null."""
    string_columns = ("facility_id", "hospital_name", "indicator_name")
    int_columns = ("report_year", "infections_observed", "cases_at_risk")
    return raw.select(
        *[blank_to_null(F.col(name)).alias(name) for name in string_columns],
        *[to_int(F.col(name)).alias(name) for name in int_columns],
    )


def known_risk(label: Column) -> Column:
    """Normalize a mortality risk label, ignoring ASCII case and surrounding spaces. Unknown labels become null."""
    return F.coalesce(
        *[F.when(label.rlike(rf"(?i)\A *{risk} *\z"), risk) for risk in MORTALITY_RISKS]
    )
