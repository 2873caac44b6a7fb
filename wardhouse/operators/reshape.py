"""Convert column-oriented JSON documents to rows.

Each operator takes a DataFrame with JSON text in ``body`` and passes its other columns through.
Malformed documents produce no rows. ``column_mapping`` maps output columns to JSON column names.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columnar_json import (
    align_by_index,
    indexed_to_array,
    parse_document,
)


def _get_passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "body"]


def with_parsed_document(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, which is null if the body is malformed."""
    return documents.select(
        *_get_passthrough_columns(documents),
        parse_document(F.col("body")).alias("document")
    )


def columnar_json_to_rows(
    documents: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return one row per document and ``row_index`` found in any mapped column; missing values become null."""
    document = F.col("document")
    aligned = align_by_index(
        {name: document[json_column] for name, json_column in column_mapping.items()}
    )
    passthrough_columns = _get_passthrough_columns(documents)
    return (
        with_parsed_document(documents)
        .select(*passthrough_columns, F.explode(aligned).alias("row_index", "entry"))
        .select(*passthrough_columns, F.col("row_index").cast("bigint"), "entry.*")
    )


def zip_columns_to_rows(
    documents: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Zip the mapped columns by position into one row per ``slot``, padding shorter columns with nulls.

    A missing index in one column shifts its later values, which ``columnar_json_to_rows`` avoids.
    A document that lacks any of the mapped columns produces no rows.
    """
    document = F.col("document")
    arrays = [
        indexed_to_array(document[json_column]).alias(name)
        for name, json_column in column_mapping.items()
    ]
    passthrough_columns = _get_passthrough_columns(documents)
    return (
        with_parsed_document(documents)
        .select(
            *passthrough_columns,
            F.posexplode(F.arrays_zip(*arrays)).alias("slot", "entry")
        )
        .select(*passthrough_columns, "slot", "entry.*")
    )
