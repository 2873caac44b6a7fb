"""Column-oriented JSON: one object that holds a whole table as ``{column: {index: value}}``.

A document is *valid* if it has exactly that structure, each index is a plain non-negative integer of
at most 18 digits, and each value is a string, a number or null. Apart from sorting, every function
here runs in time linear in the document's length, and none requires a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.text import integer_text

DOCUMENT_TYPE = "map<string, map<string, string>>"

# from_json would coerce true, [1] or {} to strings, so the structure is validated on the raw body. All
# quantifiers are possessive: the regex neither backtracks nor recurses, however long the body is.
_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_INDEX = r'"(?!(?:\\u003)?0[^"])(?:[0-9]|\\u003[0-9]){1,18}+"'


def _build_object_pattern(key: str, value: str) -> str:
    return rf'\{{{_WHITESPACE}(?:{key}{_WHITESPACE}:{_WHITESPACE}(?:{value}){_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+\}}'


_VALID_DOCUMENT = rf"\A{_WHITESPACE}{_build_object_pattern(_JSON_STRING, _build_object_pattern(_INDEX, f'{_JSON_STRING}|{_JSON_NUMBER}|null'))}{_WHITESPACE}\z"

# In a valid document, a digit followed by a quote and a colon can only be the end of an index.
_NUMBER_VALUE = rf'([0-9]"{_WHITESPACE}:{_WHITESPACE})({_JSON_NUMBER})'


def is_valid_document(body: Column) -> Column:
    """Check whether the body is a valid document. A null body returns false, not null."""
    return body.isNotNull() & body.rlike(_VALID_DOCUMENT)


def parse_document(body: Column) -> Column:
    """Parse a body into ``DOCUMENT_TYPE``, returning null if it is invalid.

    Numbers are quoted first to preserve their formatting: Spark would turn ``1e2`` into ``100.0``.
    """
    quoted = F.regexp_replace(body, _NUMBER_VALUE, '$1"$2"')
    return F.when(is_valid_document(body), F.from_json(quoted, DOCUMENT_TYPE))


def entry_count(document: Column) -> Column:
    """Return a document's row count: the number of distinct indexes across all columns."""
    indexes = F.flatten(F.transform(F.map_values(document), F.map_keys))
    return F.array_size(F.array_distinct(indexes))


def indexed_to_array(member: Column) -> Column:
    """Return the values of an ``{index: value}`` map sorted by numeric index, so that 2 precedes 10."""
    indexes = F.map_keys(member).cast("array<bigint>").alias("index")
    return F.sort_array(F.arrays_zip(indexes, F.map_values(member).alias("value")))[
        "value"
    ]


def pad_to_widest(values: Column) -> Column:
    """Format each element as an integer, zero-padded to the longest in its array. Unparseable values become null."""
    codes = F.transform(values, integer_text)
    width = F.array_max(F.transform(codes, F.length))
    # Pass the width as an array because an expression inside the lambda is re-evaluated for each element.
    widths = F.array_repeat(width, F.array_size(values))
    return F.zip_with(codes, widths, lambda code, length: F.lpad(code, length, "0"))


def align_by_index(column_maps: Mapping[str, Column]) -> Column:
    """Merge named ``{index: value}`` maps into one map from index to a struct with those field names.

    A map that is null or lacks an index produces a null field there and never shifts other values.
    """
    empty_map = F.create_map().cast("map<string, string>")

    def add_field(aligned: Column, existing_fields: list[str], name: str) -> Column:
        return F.map_zip_with(
            aligned,
            F.coalesce(column_maps[name], empty_map),
            lambda _, row, value: F.struct(
                *[row[field].alias(field) for field in existing_fields],
                value.alias(name),
            ),
        )

    names = list(column_maps)
    aligned = empty_map
    for position, name in enumerate(names):
        aligned = add_field(aligned, names[:position], name)
    return aligned
