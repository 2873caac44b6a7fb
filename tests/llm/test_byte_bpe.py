"""Compare chunked byte-level BPE encoding with tiktoken run on unchunked text."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    random_text,
    prose,
    with_extra_columns,
)
from wardhouse.llm import byte_bpe, queries
from wardhouse.llm.vocabularies import vocabulary_path

RANKS_PATH = vocabulary_path(queries.BYTE_RANKS)
CHUNK_BOUNDARY_CASES = [
    " ",
    " ",
    "\n",
    "\n\n",
    "'",
    "'ll",
    "'s",
    "l",
    "re",
    "!",
    "é",
    "😀",
    "7",
    "a" * 30,
    " " * 30,
]


@pytest.fixture(scope="module")
def whole_text_ids():
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(2, 2), (5, 3), (16, 8), (64, 40)]
)
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, whole_text_ids, chunk_chars, overlap_chars
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, CHUNK_BOUNDARY_CASES, seed) for seed in range(70)),
    ]
    encoded = byte_bpe.encode(
        create_documents(spark, texts), RANKS_PATH, chunk_chars, overlap_chars
    )
    assert [row.token_ids for row in collect_sorted(encoded)] == list(
        map(whole_text_ids, texts)
    )


def test_long_texts_and_pretokens_round_trip(spark, whole_text_ids):
    texts = [
        prose(1, 150_000),
        "x" * 70_000 + " end",
        "start" + "\n" * 40_000 + "end",
        *EDGE_CASE_TEXTS,
    ]
    encoded = byte_bpe.encode(create_documents(spark, texts), RANKS_PATH)
    rows = collect_sorted(
        encoded.withColumn("decoded", byte_bpe.decode(F.col("token_ids"), RANKS_PATH))
    )
    assert [row.token_ids for row in rows] == list(map(whole_text_ids, texts))
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_decode_concatenates_raw_bytes(spark, whole_text_ids):
    ids = whole_text_ids("𓀀")
    df = spark.createDataFrame(
        enumerate([ids[:1], ids[1:], None, [ids[0], None]]),
        "doc_id int, ids array<int>",
    )
    head, tail, from_null_array, from_null_id = (
        row[1]
        for row in collect_sorted(
            df.select("doc_id", byte_bpe.decode(df.ids, RANKS_PATH))
        )
    )
    assert head and tail and head + tail == "𓀀".encode()
    assert (from_null_array, from_null_id) == (b"", None)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, whole_text_ids):
    rows = [(1, prose(1, 40))] * 3 + [
        (1, prose(2, 40)),
        (None, prose(3, 40)),
        (None, "short"),
        (None, "short"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "token_ids",
        "chunk",
        "digest",
        "copies",
    )
    expected = [(doc_id, whole_text_ids(text)) for doc_id, text in rows]
    assert_same_rows(byte_bpe.encode(docs, RANKS_PATH, 50, 20).collect(), expected)


def test_empty_table(spark):
    assert byte_bpe.encode(create_documents(spark, []), RANKS_PATH).collect() == []


def test_sample_corpus_digests_match_reference(spark, small_lake, whole_text_ids):
    expected = []
    for row in queries.read_table(spark, small_lake, "documents").collect():
        ids = whole_text_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_digests(spark, small_lake).collect(), expected)
