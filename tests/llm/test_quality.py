"""Test suffix arrays and repetition rules against brute-force n-gram comparison."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    random_text,
    prose,
    with_extra_columns,
)
from wardhouse.llm.quality import QualityRules, assess_quality
from wardhouse.llm.suffix_array import repeat_lengths, suffix_array


def repeated_ngram_starts(tokens, ngram_size):
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def covered_positions(tokens, ngram_size):
    return {
        start + offset
        for start in repeated_ngram_starts(tokens, ngram_size)
        for offset in range(ngram_size)
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 2, 4]), max_size=60), st.sampled_from([-1, 1, 5]))
def test_suffix_array_and_repeat_lengths_match_brute_force(sequence, sentinel):
    symbols = [*sequence, sentinel]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    longest_repeats = {
        start: n
        for n in range(1, len(symbols))
        for start in repeated_ngram_starts(symbols, n)
    }
    assert repeat_lengths(np.array(symbols)).tolist() == [
        longest_repeats.get(start, 0) for start in range(len(symbols))
    ]


def test_quality_metrics_match_brute_force(spark):
    fragments = ["a ", "b ", "é😀 ", "A\t", "\n", " \n", "#& "]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, fragments, seed) for seed in range(120)),
    ] * 2
    for row, text in zip(
        collect_sorted(
            assess_quality(
                create_documents(spark, texts), QualityRules(passage_words=4)
            )
        ),
        texts,
    ):
        words = [word.decode() for word in (text or "").encode().split()]
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered_positions(words, 3))
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        assert row.longest_repeat == max(
            [0, *(n for n in range(1, len(words)) if repeated_ngram_starts(words, n))]
        )
        span_words = [
            word
            for start, end in row.repeated_spans
            for word in text[start:end].split()
        ]
        assert span_words == [
            words[position] for position in sorted(covered_positions(words, 4))
        ]
        assert row.covered_chars == len("".join(span_words))


def test_each_threshold_applies_independently(spark):
    def make_repetitive_text(passage_words, filler_words):
        return " ".join(
            [prose(1, passage_words), prose(2, filler_words), prose(1, passage_words)]
        )

    cases = {
        prose(1, 49): (True, False),
        prose(1, 50): (False, True),
        make_repetitive_text(30, 59): (True, False),
        make_repetitive_text(30, 60): (False, False),
        make_repetitive_text(30, 120): (False, True),
        make_repetitive_text(200, 2000): (False, True),
        make_repetitive_text(201, 2000): (False, False),
        prose(3, 200_000): (False, True),
        "again " * 200_000: (True, False),
    }
    rows = collect_sorted(assess_quality(create_documents(spark, cases)).drop("text"))
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())
    assert rows[-1].longest_repeat == 199_999


def test_handles_null_ids_extra_columns_and_empty_input(spark):
    docs = with_extra_columns(
        spark.createDataFrame([(None, prose(1, 60))] * 2, DOCUMENTS_SCHEMA),
        "KEPT",
        "n_words",
        "a.b",
    )
    docs = with_extra_columns(docs, "twice", "twice", "new_n_words")
    assert (
        assess_quality(docs).select("kept", "n_words", "`a.b`").collect()
        == [(True, 60, "extra")] * 2
    )
    assert assess_quality(create_documents(spark, [])).collect() == []
