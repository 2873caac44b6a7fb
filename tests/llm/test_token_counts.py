"""Test the longest-match automaton against the WordPiece model from the tokenizers library."""

from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    prose,
    with_extra_columns,
)
from wardhouse.llm.queries import WORD_PIECES
from wardhouse.llm.token_counts import LongestMatchAutomaton, count_tokens, read_pieces
from wardhouse.llm.vocabularies import vocabulary_path
from wardhouse.llm.words import WordCache

PIECES = st.lists(st.text("abc", min_size=1, max_size=5), max_size=14)


def make_greedy_counter(initial_pieces, continuation_pieces):
    """Build a WordPiece token counter. The continuation prefix is a space, since words never contain one."""
    pieces = dict.fromkeys(
        [
            "[ unknown ]",
            *initial_pieces,
            *(f" {piece}" for piece in continuation_pieces),
        ]
    )
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = WordPiece(
        vocabulary,
        unk_token="[ unknown ]",
        continuing_subword_prefix=" ",
        max_input_chars_per_word=999,
    )
    return lambda word: sum(token.id != 0 for token in model.tokenize(word))


@settings(max_examples=400, deadline=None)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=10, max_size=10),
)
def test_counts_match_wordpiece_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    initial_pieces = ["a", *initial_pieces]
    continuation_pieces = ["a", "b", *continuation_pieces]
    automaton = LongestMatchAutomaton(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == list(
        map(make_greedy_counter(initial_pieces, continuation_pieces), words)
    )


def test_counts_tokens_with_sentencepiece_vocabulary(spark):
    path = vocabulary_path(WORD_PIECES)
    count_pieces = make_greedy_counter(
        *read_pieces(Path(path).read_bytes(), is_sentencepiece=True)
    )
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), "the unbelievable 𓀀"]
    for row, text in zip(
        collect_sorted(count_tokens(create_documents(spark, texts), path)), texts
    ):
        piece_counts = [
            count_pieces(word.decode()) for word in (text or "").encode().split()
        ]
        unknown_count = piece_counts.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(piece_counts),
            sum(piece_counts) + unknown_count,
            unknown_count,
        )


def test_handles_text_vocabulary_long_words_duplicate_rows_and_extra_columns(
    spark, tmp_path
):
    path = tmp_path / "vocab.txt"
    path.write_text("un\nunaffx\n##aff\n##able\n##a\n")
    rows = [(None, "unaffable unaffz")] * 2 + [(1, "un" + "a" * 1_000_000)]
    counts_df = count_tokens(
        with_extra_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "n_tokens", "col"
        ),
        str(path),
    )
    assert sorted(counts_df.select("n_tokens", "n_unknown", "col").collect()) == [
        *[(4, 1, "extra")] * 2,
        (1_000_001, 0, "extra"),
    ]
    assert count_tokens(create_documents(spark, []), str(path)).collect() == []


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)),
        pa.int32(),
        capacity=3,
    )
    for words in (["a", "bb", "a"], [], ["bb", "ccc", "dddd", "a"], ["a"]):
        assert cache.lookup(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "dddd", "a"]
