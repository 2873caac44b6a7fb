"""Test the range coder and token file round trips."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    prose,
    with_extra_columns,
)
from wardhouse.llm import queries
from wardhouse.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from wardhouse.llm.token_files import read_token_files, write_token_files
from wardhouse.llm.vocabularies import vocabulary_path

WORD_TOKENIZER_PATH = vocabulary_path(queries.WORD_TOKENIZER)


def encode_texts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def read_token_stream(spark, path):
    """Return (doc_id, token IDs) pairs in stream order, asserting that the documents are contiguous."""
    rows = collect_sorted(read_token_files(spark, path), "start")
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def bits_per_id(ids):
    return 8 * len(encode_blocks([ids])[0]) / len(ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 65_535, 300_000]), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_blocks_round_trip(blocks):
    assert [
        ids.tolist()
        for ids in decode_blocks(encode_blocks(list(map(np.array, blocks))))
    ] == blocks


def test_blocks_are_encoded_independently():
    rng = np.random.default_rng(1)
    distribution_shift = np.r_[
        np.zeros(IDS_PER_BLOCK // 2, int), np.arange(IDS_PER_BLOCK // 2)
    ]
    blocks = [
        rng.permutation(IDS_PER_BLOCK),
        np.full(IDS_PER_BLOCK, 9),
        distribution_shift,
        rng.zipf(1.3, 777) % 50_000,
        np.array([5]),
    ]
    encoded_blocks = encode_blocks(blocks)
    for ids, block in zip(blocks, encoded_blocks):
        assert encode_blocks([ids]) == [block]
        assert np.array_equal(decode_blocks([block])[0], ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.integers(0, 64, IDS_PER_BLOCK)) < 6.5
    assert bits_per_id(np.minimum(rng.geometric(0.2, IDS_PER_BLOCK), 63)) < 4.2
    assert bits_per_id(np.resize(rng.permutation(64), IDS_PER_BLOCK)) < 0.6
    # Each ID is followed by 0 and 1 equally often, so predicting the next ID requires an order-2 context.
    assert bits_per_id(np.resize([0, 0, 1, 1], IDS_PER_BLOCK)) < 0.2


def test_detects_corrupt_blocks():
    [block] = encode_blocks([np.random.default_rng(3).integers(0, 900, 60)])
    # Corrupt one byte at a time. Skip the trailing bytes, which hold more precision than decoding needs.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 0x11]) + block[i + 1 :]
        for i in range(len(block) - 8)
    ]
    for corrupt_block in [b"", block[:-5], block[:-24], *flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([block, corrupt_block])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_preserves_document_order_across_shards(
    spark, many_partitions, tmp_path, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 90_000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    write_token_files(
        create_documents(spark, texts).repartition(3),
        str(tmp_path),
        vocabulary_path(name),
        end_id=1,
    )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 1
    assert read_token_stream(spark, str(tmp_path)) == list(
        enumerate(encode_texts(vocabulary_path(name), texts))
    )


def test_handles_null_ids_ties_duplicate_rows_and_extra_columns(spark, tmp_path):
    rows = [(7, "same"), (7, "same"), (7, "other"), (None, "first"), (-3, None)]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "tie", "shard", "start"
    )
    write_token_files(docs, str(tmp_path), WORD_TOKENIZER_PATH, end_id=1)
    stream = read_token_stream(spark, str(tmp_path))
    assert [doc_id for doc_id, _ in stream] == [None, -3, 7, 7, 7]
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        stream, list(zip(doc_ids, encode_texts(WORD_TOKENIZER_PATH, texts)))
    )


def test_output_is_unreadable_until_complete_and_never_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        create_documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, end_id=1
    )
    assert read_token_stream(spark, str(tmp_path)) == []
    with pytest.raises(AnalysisException):
        write_token_files(
            create_documents(spark, ["again"]),
            str(tmp_path),
            WORD_TOKENIZER_PATH,
            end_id=1,
        )


def test_sample_corpus_digests_match_reference(spark, small_lake):
    docs = collect_sorted(queries.read_table(spark, small_lake, "documents"))
    start = 0
    expected = []
    for row, ids in zip(
        docs, encode_texts(WORD_TOKENIZER_PATH, [row.text for row in docs])
    ):
        expected.append(
            (
                row.doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert_same_rows(queries.token_file_digests(spark, small_lake).collect(), expected)
