"""Compare automaton matching with a brute-force n-gram search. All benchmark items are synthetic."""

import re

import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    random_text,
    prose,
    with_extra_columns,
)
from wardhouse.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, ngram_size):
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(ngram_size, len(extract_words(item)))
        ngrams = [
            extract_words(item)[start : start + size]
            for start in range(len(extract_words(item)) - size + 1)
        ]
        for start in range(len(words) if size else 0):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return [words[position] for position in sorted(hit_positions)], sorted(
        map(str, item_ids - {None})
    )


@pytest.mark.parametrize("automaton_windows", [25, 1_000_000])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_windows
):
    fragments = ["a ", "A, ", "b\n", "é ", "É-", "7", "😀 ", "_"]
    items = [(seed, random_text(seed, fragments, seed)) for seed in range(2, 15)]
    items += [(20, None), (21, "?!"), (None, "one"), (100, items[8][1]), items[8]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(100 + seed, fragments, seed) for seed in range(150)),
    ] * 2
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows = collect_sorted(
        find_contamination(
            create_documents(spark, texts), benchmark, ["text"], 4, automaton_windows
        )
    )
    for row, text in zip(rows, texts, strict=True):
        hit_words, item_ids = brute_force_contamination(text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(extract_words(text)),
            len(hit_words),
            item_ids,
        )
        assert row.contaminated == bool(hit_words)
        assert [
            word
            for span in row.hit_spans
            for word in extract_words(text[span.start : span.end])
        ] == hit_words


def test_detects_question_and_answer_at_end_of_long_text(spark):
    question = "Which of the nine made-up moons of Zorb is the smallest one?"
    benchmark = spark.createDataFrame(
        [("q1", question, "Little Zorb")], ["item_id", "question", "answer"]
    )
    text = f"{prose(1, 200_000)} 😀 {question.upper()} no. (little\nzorb)"
    [row] = find_contamination(
        create_documents(spark, [text]), benchmark, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        question.upper()[:-1],
        "little\nzorb",
    ]
    assert row.item_ids == ["q1"]


def test_handles_null_ids_extra_columns_and_empty_tables(spark):
    benchmark = with_extra_columns(
        spark.createDataFrame([(1, "one"), (2, "two")], BENCHMARK_SCHEMA),
        "col",
        "doc_id",
    )
    docs = with_extra_columns(
        spark.createDataFrame([(None, "one two")] * 2, DOCUMENTS_SCHEMA),
        "digest",
        "earlier",
        "n_hit",
    )
    result = find_contamination(docs, benchmark, automaton_windows=1).select(
        "n_hit", "digest", "earlier"
    )
    assert result.collect() == [(2, "extra", "extra")] * 2
    assert (
        find_contamination(docs, benchmark.limit(0))
        .select("n_words", "contaminated")
        .collect()
        == [(2, False)] * 2
    )
    assert find_contamination(create_documents(spark, []), benchmark).collect() == []
