"""Test column expressions against fixed cases and Python reference implementations."""

import itertools
import json
import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardhouse.functions import columnar_json
from wardhouse.functions.money import sum_money
from wardhouse.functions.text import blank_to_null, to_double, to_int, to_long, zero_pad

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_int(spark, either_mode):
    valid = {
        " 8 ": 8,
        "8.7": 8,
        "-8.7": -8,
        "+8.": 8,
        "-0.5": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
    }
    malformed = [
        "120 +",
        "1e3",
        "2147483648",
        ".5",
        "\t8",
        "8\n",
        "8.7.1",
        "٨",
        "-",
        "",
        None,
    ]
    assert_cases(spark, to_int, valid | dict.fromkeys(malformed))


def test_to_long(spark, either_mode):
    assert_cases(
        spark,
        to_long,
        {" +8 ": 8, str(2**63 - 1): 2**63 - 1, str(2**63): None, "8.0": None},
    )


def test_to_double(spark, either_mode):
    valid = {
        "12.5": 12.5,
        " 1.25e+04 ": 12500.0,
        ".5": 0.5,
        "-5.": -5.0,
        " -Infinity ": -math.inf,
    }
    malformed = [
        "$1,200.50",
        "38,01",
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "nan",
        "1e",
        ".",
        "1\n",
        "",
        None,
    ]
    assert_cases(spark, to_double, valid | dict.fromkeys(malformed))
    assert math.isnan(evaluate(spark, to_double, [" NaN"])[0])


def test_numeric_parsing_matches_reference_regexes(spark, either_mode):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("019.,+-edx: \t", repeat=length)
    ]
    int_pattern = r" *([+-]?\d+)(\.\d*)? *"
    double_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *"
    assert_cases(
        spark,
        to_int,
        {
            text: (match := re.fullmatch(int_pattern, text)) and int(match[1])
            for text in texts
        },
    )
    assert_cases(
        spark,
        to_double,
        {text: re.fullmatch(double_pattern, text) and float(text) for text in texts},
    )


def test_zero_pad_does_not_truncate(spark):
    cases = {
        "7": "007",
        "0": "000",
        "1234": "1234",
        "-5": "0-5",
        " ": "00 ",
        "😀": "00😀",
        "": None,
        None: None,
    }
    assert_cases(spark, lambda col: zero_pad(col, 3), cases)


def test_blank_to_null_preserves_spaces(spark):
    assert_cases(spark, blank_to_null, {"": None, " ": " ", "a": "a", None: None})


@few_examples
@given(st.lists(st.text(max_size=5), min_size=20))
def test_zero_pad_is_idempotent(spark, texts):
    padded_twice = evaluate(spark, lambda col: zero_pad(zero_pad(col, 3), 3), texts)
    assert padded_twice == [text.rjust(3, "0") if text else None for text in texts]


@few_examples
@given(st.lists(st.integers(-(10**13), 10**13), min_size=20), st.integers(1, 7))
def test_sum_money_is_exact_regardless_of_partitioning(
    spark, amounts_in_cents, num_partitions
):
    amounts = [(cents / 100,) for cents in amounts_in_cents] + [
        (None,),
        (math.nan,),
        (math.inf,),
        (-math.inf,),
    ]
    total = (
        spark.createDataFrame(amounts, "amount double")
        .repartition(num_partitions)
        .agg(sum_money("amount"))
        .first()
    )
    assert total.amount == float(Decimal(sum(amounts_in_cents)) / 100)


def test_sum_money_includes_large_amounts_without_overflow(spark):
    assert (
        spark.createDataFrame([(1e300,), (1e300,)], "amount double")
        .agg(sum_money("amount"))
        .first()[0]
        == 2e300
    )


def parse_in_python(body):
    """Parse columnar JSON, preserving numbers as strings, or return None if the body is invalid."""
    try:
        document = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    is_valid = isinstance(document, dict) and all(
        isinstance(column, dict)
        and all(re.fullmatch("0|[1-9][0-9]{0,17}", index) for index in column)
        and all(isinstance(value, str | None) for value in column.values())
        for column in document.values()
    )
    return document if is_valid else None


def test_parse_document_matches_python_on_corrupted_input(spark):
    # A synthetic document, deliberately corrupted at every position.
    body = r'{"A b":{"0":38.00,"12":"x\"7\":5 é\\","345":null}, "c" : {"9":-1E+2}, "ddd":{}}'
    bodies = [body[:pos] for pos in range(len(body) + 1)]
    bodies += [body[:pos] + body[pos + 1 :] for pos in range(len(body))]
    bodies += [
        body[:pos] + char + body[pos:]
        for pos in range(len(body) + 1)
        for char in '0,"} \t\\-'
    ]
    bodies += [
        f'{{"a":{{"0":{value}}}}}'
        for value in ("true", "[1]", "{}", "NaN", "-0", "'x'", "1" * 2000)
    ]
    bodies += [
        f'{{"a":{{"{index}":1}}}}' for index in ("9" * 18, "9" * 19, "+1", "1.0", r"01")
    ]
    assert_cases(
        spark,
        columnar_json.parse_document,
        {body: parse_in_python(body) for body in bodies},
    )


def test_parses_large_document_without_truncation(spark):
    body = json.dumps(
        {
            "a": {index: index for index in range(200_000)},
            "b": {"200000": '"\\' * 200_000},
        }
    )
    entry_counts = evaluate(
        spark,
        lambda col: columnar_json.entry_count(columnar_json.parse_document(col)),
        [body, None],
    )
    assert entry_counts == [200_001, None]


def test_indexed_to_array_sorts_by_numeric_index(spark, either_mode):
    indexed_maps = [{"0": "a", "10": "b", "2": "c", "7": None}, {}, None]
    arrays = evaluate(
        spark, columnar_json.indexed_to_array, indexed_maps, "map<string, string>"
    )
    assert arrays == [["a", "c", None, "b"], [], None]


def test_pad_to_widest(spark, either_mode):
    arrays = [
        ["1", "38.0", "0", "", None, "956", "TO BE DONE"],
        ["0007", "12"],
        [None],
        [],
        None,
    ]
    padded = evaluate(spark, columnar_json.pad_to_widest, arrays, "array<string>")
    assert padded == [
        ["001", "038", "000", None, None, "956", None],
        ["07", "12"],
        [None],
        [],
        None,
    ]
