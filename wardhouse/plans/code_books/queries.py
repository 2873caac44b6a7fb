"""Entry points that run the code book jobs against a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators import reshape
from wardhouse.plans.code_books import editions, reconcile
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import (
    APR_DRG_CODE,
    CODE_BOOK_EDITIONS,
    CODE_BOOK_FIELDS,
    DRG_CODE_BOOK,
)
from wardhouse.sources.json_files import report_malformed_documents
from wardhouse.sources.scratch import new_scratch_path


def _read_and_check_editions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return all editions, after reporting the malformed ones that the calling job will skip."""
    documents = Lake(spark, lake_dir).read(CODE_BOOK_EDITIONS)
    report_malformed_documents(documents, new_scratch_path(spark, "rejected_editions"))
    return documents


def edition_entry_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flag malformed editions and count the entries per column in the valid ones."""
    return editions.count_entries(Lake(spark, lake_dir).read(CODE_BOOK_EDITIONS))


def edition_descriptions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List each edition's descriptions in numeric index order."""
    return editions.get_ordered_descriptions(_read_and_check_editions(spark, lake_dir))


def edition_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List each edition's DRG codes, zero-padded to the same width within the edition."""
    return editions.get_padded_codes(_read_and_check_editions(spark, lake_dir))


def edition_entries_by_position(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Explode each edition into rows by zipping its columns by position."""
    return reshape.zip_columns_to_rows(
        _read_and_check_editions(spark, lake_dir).drop("issued_at"), CODE_BOOK_FIELDS
    )


def edition_entries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Explode each edition into rows by aligning its columns on their index keys."""
    return reshape.columnar_json_to_rows(
        _read_and_check_editions(spark, lake_dir).drop("issued_at"), CODE_BOOK_FIELDS
    )


def diff_code_books(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize the differences between each edition and the master code book."""
    lake = Lake(spark, lake_dir)
    return reconcile.diff_code_books(
        lake.read(CODE_BOOK_EDITIONS), lake.original(APR_DRG_CODE)
    )


def merge_code_books(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the master code book and upsert all editions into it, keeping the latest entry per code."""
    path = new_scratch_path(spark, reconcile.MERGED_DRG_CODE.name)
    reconcile.initialize_from_master(Lake(spark, lake_dir).read(DRG_CODE_BOOK), path)
    return reconcile.merge_code_books(_read_and_check_editions(spark, lake_dir), path)
