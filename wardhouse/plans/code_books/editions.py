"""Per-edition views. Each edition is processed within a single row, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columnar_json import indexed_to_array, pad_to_widest
from wardhouse.operators.reshape import with_parsed_document
from wardhouse.plans.schemas import CODE_BOOK_FIELDS

_ENTRY_COUNTS = ("drg_entries", "description_entries", "mdc_entries", "type_entries")


def count_entries(editions: DataFrame) -> DataFrame:
    """Return each edition's validity flag (``sound``) and entry count per column, null for missing columns."""
    document = F.col("document")
    counts = [
        F.array_size(F.map_keys(document[field])).cast("bigint").alias(name)
        for name, field in zip(_ENTRY_COUNTS, CODE_BOOK_FIELDS.values())
    ]
    return with_parsed_document(editions).select(
        "edition_id", document.isNotNull().alias("sound"), *counts
    )


def get_ordered_descriptions(editions: DataFrame) -> DataFrame:
    """Return each edition's descriptions in index order, with a consecutive zero-based position in ``slot``."""
    descriptions = indexed_to_array(
        F.col("document")[CODE_BOOK_FIELDS["long_description"]]
    )
    return with_parsed_document(editions).select(
        "edition_id", F.posexplode(descriptions).alias("slot", "description")
    )


def get_padded_codes(editions: DataFrame) -> DataFrame:
    """Return each edition's DRG codes in index order, zero-padded to the width of that edition's longest code."""
    codes = pad_to_widest(indexed_to_array(F.col("document")[CODE_BOOK_FIELDS["drg"]]))
    return with_parsed_document(editions).select(
        "edition_id", F.posexplode(codes).alias("slot", "code")
    )
