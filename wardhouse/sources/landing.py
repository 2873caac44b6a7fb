"""Readers for the landing zone, where raw files are stored as ``<root>/<dataset>/<file id>-<file name>``.

A file is read as CSV with a header if its name contains ``.csv``, and as column-oriented JSON otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import to_long
from wardhouse.operators.profiling import cast_to_inferred_types, infer_types
from wardhouse.operators.reshape import columnar_json_to_rows, with_parsed_document
from wardhouse.sources.csv_files import (
    read_csv_records,
    unquote_field,
    scan_csv,
    scan_mixed_csv,
)
from wardhouse.sources.json_files import scan_json

CSV_EXTENSION = ".csv"
MAX_COLUMNS = 20_480


def _path_part(position: int) -> Column:
    # File paths are URIs, so escape plus signs to keep url_decode from turning them into spaces.
    return F.expr(
        f"url_decode(replace(split_part(file_path, '/', {position}), '+', '%2B'))"
    )


def scan_landed_csv(
    spark: SparkSession, path: str, headers: Sequence[str], **options: object
) -> DataFrame:
    """Read the given columns from landed CSV files of any layout, with a leading ``file_id`` column.

    ``file_id`` is the numeric prefix of the file name, or null if there is none. Options are passed
    to ``scan_mixed_csv``.
    """
    file_id = F.regexp_extract("file_path", r"/(-?[0-9]+)-[^/]*\z", 1)
    return scan_mixed_csv(
        spark, path, headers, per_file=[to_long(file_id).alias("file_id")], **options
    )


def scan_cells(spark: SparkSession, root: str) -> DataFrame:
    """Return every value in a landing directory in long format: ``dataset, column_name, value``.

    Each column of a file also emits a null cell, so that empty columns are preserved.
    Malformed JSON documents are skipped.
    """
    dataset = _path_part(-2).alias("dataset")
    csv_options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{CSV_EXTENSION}*"}
    unpivot_expr = "inline(arrays_zip(names, slice(nvl(fields, array()), 1, size(names)))) AS (column_name, value)"
    csv_cells = (
        read_csv_records(spark, root, [dataset, F.col("names")], **csv_options)
        .selectExpr("dataset", unpivot_expr)
        .withColumn("value", unquote_field(F.col("value")))
    )
    documents = scan_json(spark, root, recursiveFileLookup=True).filter(
        ~_path_part(-1).contains(CSV_EXTENSION)
    )
    json_cells = (
        with_parsed_document(documents)
        .select(
            dataset, F.inline(F.map_entries("document")).alias("column_name", "member")
        )
        .selectExpr(
            "dataset", "column_name", "explode_outer(map_values(member)) AS value"
        )
    )
    return csv_cells.unionByName(json_cells)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Return the inferred type and value count for each dataset and column in a landing directory."""
    return infer_types(scan_cells(spark, root), ["dataset", "column_name"])


def _scan_columnar_json(spark: SparkSession, path: str) -> DataFrame:
    documents = scan_json(spark, path)
    distinct_keys = (
        with_parsed_document(documents)
        .select(F.explode(F.map_keys("document")))
        .distinct()
    )
    column_names = sorted(name for (name,) in distinct_keys.take(MAX_COLUMNS + 1))
    if not 0 < len(column_names) <= MAX_COLUMNS:
        raise ValueError(
            f"{path} does not hold a column-oriented table of 1 to {MAX_COLUMNS} columns"
        )
    column_mapping = {
        f"field_{position}": name for position, name in enumerate(column_names)
    }
    return (
        columnar_json_to_rows(documents, column_mapping)
        .select(*column_mapping)
        .toDF(*column_names)
    )


def scan_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one dataset with all columns as strings, detecting the format from its file names."""
    file_names = (
        spark.read.format("binaryFile").load(path).selectExpr("_metadata.file_name")
    )
    is_csv = not file_names.filter(F.col("file_name").contains(CSV_EXTENSION)).isEmpty()
    return scan_csv(spark, path) if is_csv else _scan_columnar_json(spark, path)


def scan_auto(spark: SparkSession, path: str) -> DataFrame:
    """Read one dataset for exploration, inferring the format from file names and column types from values."""
    return cast_to_inferred_types(scan_as_text(spark, path))
