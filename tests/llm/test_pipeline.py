"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.samples import prose, with_extra_columns
from wardhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved by nobody at all"
QUESTION = prose(99, 15)
TEXTS = {
    0: None,
    1: "",
    2: "spam and eggs " * 40,
    3: f"{prose(3, 80)}\n{FOOTER}",
    4: f"{FOOTER}\n{prose(3, 78)}",
    5: f"{prose(5, 80)} {QUESTION}",
    6: prose(6, 30_000),
    7: f"{prose(7, 80)}\n{FOOTER}",
    None: prose(8, 80),
}
EXPECTED_TEXTS = {3: prose(3, 80), 6: TEXTS[6], 7: TEXTS[7], None: TEXTS[None]}


def write_corpus(spark, corpus_dir, texts):
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in texts], DOCUMENTS_SCHEMA
    )
    with_extra_columns(docs, "kept", "contaminated").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    return write_corpus(spark, tmp_path, [*TEXTS.items(), (7, TEXTS[7])])


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs, doc_ids_by_stage = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.schema == spark.createDataFrame([], DOCUMENTS_SCHEMA).schema
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 3, 4, 5, 6, 7, 7],
        [None, 3, 4, 5, 6, 7, 7],
        [None, 3, 5, 6, 7],
        [None, 3, 6, 7],
    ]
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in EXPECTED_TEXTS.items()
    }
    encoded = corpus_pipeline.tokenise(spark, docs, corpus).collect()
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in EXPECTED_TEXTS.items()
    }


def test_each_stage_handles_edge_cases_in_isolation(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert [
        len(stage(spark, docs, corpus).collect()) for _, stage in corpus_pipeline.STAGES
    ] == [7, 10, 7, 9, 10]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
