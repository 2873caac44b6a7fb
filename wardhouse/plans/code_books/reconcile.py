"""Reconcile local editions with the master code book. Entries without a valid code are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columnar_json import is_valid_document
from wardhouse.operators.ranking import first_per_group
from wardhouse.plans.schemas import APR_DRG_CODE
from wardhouse.plans.star.convert import to_drg_codes
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.tables import Table

# An entry's lineage, in order of precedence. Master entries have no issue date or edition id.
_LINEAGE_COLUMNS = {
    "issued_at": "timestamp_ntz",
    "edition_id": "bigint",
    "file_name": "string",
    "row_index": "bigint",
}
MERGED_DRG_CODE = Table("merged_drg_code", {**APR_DRG_CODE.columns, **_LINEAGE_COLUMNS})


def diff_code_books(editions: DataFrame, master: DataFrame) -> DataFrame:
    """Count each valid edition's unchanged, changed, added and missing codes relative to the DRG dimension.

    A code is unchanged if all of the edition's entries for it also appear in the master.
    """
    entry_expr = "struct(code, description, mdc_code, type) AS entry"
    master = master.filter("code IS NOT NULL")
    master_codes = master.selectExpr("code", "true AS known").distinct()
    master_entries = master.selectExpr(entry_expr, "true AS listed").distinct()
    compared = (
        to_drg_codes(editions, keep=["edition_id"])
        .selectExpr("edition_id", "code", entry_expr)
        .join(master_entries, "entry", "left")
        .groupBy("edition_id", "code")
        .agg(F.expr("every(listed IS NOT NULL) AS same"))
        .join(master_codes, "code", "left")
    )
    valid_editions = editions.filter(is_valid_document(F.col("body"))).select(
        "edition_id"
    )
    return (
        compared.unionByName(valid_editions, allowMissingColumns=True)
        .groupBy("edition_id")
        .agg(
            F.expr("count_if(same) AS same_codes"),
            F.expr("count_if(known AND NOT same) AS changed_codes"),
            F.expr("count_if(code IS NOT NULL AND known IS NULL) AS added_codes"),
        )
        .withColumn(
            "absent_codes",
            master_codes.agg(F.count("*")).scalar()
            - F.expr("same_codes + changed_codes"),
        )
    )


def _entries(documents: DataFrame) -> DataFrame:
    available = {*documents.columns, "row_index"}
    lineage = [
        name if name in available else F.lit(None).cast(dtype).alias(name)
        for name, dtype in _LINEAGE_COLUMNS.items()
    ]
    return to_drg_codes(documents, keep=lineage)


def _latest_per_code(entries: DataFrame) -> DataFrame:
    latest_entries = first_per_group(
        entries, ["code"], [F.desc_nulls_last(name) for name in _LINEAGE_COLUMNS]
    )
    return latest_entries.filter("code IS NOT NULL")


def get_latest_entries(code_book: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the latest entry for each code across the master and all editions."""
    return _latest_per_code(_entries(code_book).unionByName(_entries(editions)))


def merged_drg_codes(root: str) -> PublishedTable:
    """Return the merged code book table for the lake at ``root``."""
    return PublishedTable(MERGED_DRG_CODE, f"{root}/{MERGED_DRG_CODE.name}")


def initialize_from_master(code_book: DataFrame, path: str) -> None:
    """Publish the master code book, deduplicated by code, as the merge target for editions."""
    PublishedTable(MERGED_DRG_CODE, path).publish(_latest_per_code(_entries(code_book)))


def merge_code_books(editions: DataFrame, path: str) -> DataFrame:
    """Upsert editions into the published DRG table and return it. A code's latest entry replaces the entire row.

    Each stored entry includes its lineage, so the merge is idempotent and independent of the order
    in which editions are applied. Codes missing from an edition are not deleted.
    """
    table = PublishedTable(MERGED_DRG_CODE, path)
    merged = table.publish(_latest_per_code(table.together_with(_entries(editions))))
    return merged.select(*APR_DRG_CODE.columns, "edition_id")
