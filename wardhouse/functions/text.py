"""Conversions of raw strings. Malformed input becomes null, whether or not the session is in ANSI mode."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Spark's casts alone would also accept "1d", "0x1p3", "inf" and tabs, and
# they incur the cost of an exception for every malformed value.
DIGITS = r"\A *[+-]?[0-9]++ *\z"
DIGITS_WITH_FRACTION = r"\A *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"
NUMBER = r"\A *(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|[+-]?Infinity|NaN) *\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other values, including whitespace-only strings, are unchanged."""
    return F.when(text != "", text)


def _is_plain_number(text: Column, excluded_char: str) -> Column:
    """Check whether a value can skip the regex match, which costs more than the cast itself.

    Most values take this fast path: a string that starts with 1 to 9 and ends with a digit cannot be in
    a format that only Spark accepts. ``excluded_char`` is a common character that would fail the cast.
    """
    starts_with_digit = text.between("1", chr(ord("9") + 1))
    ends_with_digit = F.lit(string.digits).contains(F.substring(text, -1, 1))
    return starts_with_digit & ends_with_digit & ~text.contains(excluded_char)


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer. Fractions are truncated, so ``8.7`` is 8; ``120 +`` and ``1e3`` become null."""
    integer_part = F.substring_index(text, ".", 1)
    return (
        F.when(_is_plain_number(text, "."), text)
        .when(text.rlike(DIGITS_WITH_FRACTION), integer_part)
        .try_cast("int")
    )


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer with no fractional part."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity``; ``$1,200.50`` becomes null."""
    return F.when(
        _is_plain_number(text, ",") | text.rlike(NUMBER), text.try_cast("double")
    )


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad a code with zeros. Longer codes are not truncated, so that a length check can catch them."""
    return F.when(F.length(text) >= width, text).when(
        text != "", F.lpad(text, width, "0")
    )


def integer_text(text: Column) -> Column:
    """Normalise an integer string: ``38.0`` and ``038`` both become ``38``."""
    return to_int(text).cast("string")
