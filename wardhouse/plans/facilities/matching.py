"""Fuzzy-match unregistered facility ids to the register by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.similarity import find_closest_within_two_edits
from wardhouse.sources.scratch import materialize

_HAS_ID_AND_NAME = "facility_id <> '' AND facility_name <> ''"
_NORMALIZED_NAME = "lower(trim(facility_name)) AS text"


def match_unknown_facilities(
    raw_discharges: DataFrame, register: DataFrame
) -> DataFrame:
    """Match each unregistered id and name pair to the registered facility with the closest name.

    Full names are compared after trimming and lowercasing. The maximum edit distance for a match is two.
    """
    unregistered = materialize(
        raw_discharges.filter(_HAS_ID_AND_NAME)
        .groupBy("facility_id", "facility_name")
        .agg(F.expr("count(*) AS discharge_count"))
        .join(register.select("facility_id").distinct(), "facility_id", "left_anti")
        .selectExpr("*", _NORMALIZED_NAME)
    )
    candidates = register.filter(_HAS_ID_AND_NAME).selectExpr(
        "facility_id AS id", _NORMALIZED_NAME
    )
    return unregistered.join(
        find_closest_within_two_edits(unregistered, candidates), "text", "left"
    ).selectExpr(
        "facility_id",
        "facility_name",
        "discharge_count",
        "id AS matched_id",
        "edit_distance",
    )
