"""Linear-time WordPiece token counts, based on Song et al., "Fast WordPiece Tokenization" (2021).

Greedy matching takes the longest piece that starts a word, then the longest that continues it,
and so on. A trie with failure links does this without backtracking: when the next character has
no transition, the link gives the number of pieces completed so far and the node from which to
resume matching. Only the count is tracked, so the pieces are never materialised.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from wardhouse.llm.batches import apply_arrow_batched, whole_text, with_struct_fields
from wardhouse.llm.vocabularies import broadcast_vocabulary
from wardhouse.llm.words import LOOKUP_BYTES, WordCache, split_words, segment_sums

CONTINUATION_MARK = "##"
WORD_START_MARK = "▁"

_START, _CONTINUE = 0, 1
_COUNTS_TYPE = pa.struct(
    dict.fromkeys(("n_words", "n_tokens", "n_unknown"), pa.int64())
)


class LongestMatchAutomaton:
    """Counts the pieces in a word under greedy longest-match tokenisation."""

    def __init__(self, initial_pieces: Iterable[str], suffix_pieces: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {self._add(_CONTINUE, piece) for piece in suffix_pieces}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherited_link(self, node: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until ``char`` matches. Return the node reached and the number of pieces popped."""
        n_popped = 0
        while self._failure[node] is not None:
            n_popped += self._popped[node]
            node = self._failure[node]
            if char in self._children[node]:
                return self._children[node][char], n_popped
        return None, 0

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if the word cannot be tokenised with this vocabulary."""
        children = self._children
        node = _START
        n_pieces = 0
        for char in word:
            next_node = children[node].get(char)
            if next_node is None:
                next_node, n_popped = self._inherited_link(node, char)
                if next_node is None:
                    return 0
                n_pieces += n_popped
            node = next_node
        while node != _CONTINUE:
            n_pieces += self._popped[node]
            node = self._failure[node]
            if node is None:
                return 0
        return n_pieces


def read_pieces(content: bytes, is_sentencepiece: bool) -> tuple[list[str], list[str]]:
    """Parse a vocabulary file into word-initial pieces and suffix (continuation) pieces.

    A SentencePiece model marks word-initial pieces, and any single-character piece may also start a word.
    A text file lists one piece per line and marks suffix pieces.
    """
    if not is_sentencepiece:
        pieces = [line.decode() for line in content.splitlines()]
        suffixes = [
            piece.removeprefix(CONTINUATION_MARK)
            for piece in pieces
            if piece.startswith(CONTINUATION_MARK)
        ]
        return [
            piece for piece in pieces if not piece.startswith(CONTINUATION_MARK)
        ], suffixes
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    initial = [
        piece.removeprefix(WORD_START_MARK)
        for piece in pieces
        if piece[0] == WORD_START_MARK or not piece[1:]
    ]
    return initial, [piece for piece in pieces if piece[0] != WORD_START_MARK]


@lru_cache(maxsize=1)
def _get_piece_count_cache(content: bytes, is_sentencepiece: bool) -> WordCache:
    automaton = LongestMatchAutomaton(*read_pieces(content, is_sentencepiece))
    return WordCache(lambda words: list(map(automaton.count, words)), pa.int32())


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to each row, without a shuffle.

    The vocabulary is a SentencePiece ``.model`` or a WordPiece list; see ``read_pieces``. Words
    are split on ASCII whitespace, are not normalised, and have no length limit. A word that
    cannot be tokenised counts as one unknown token. All counts are zero for null or empty text,
    and rows are not deduplicated.
    """
    vocabulary = broadcast_vocabulary(vocabulary_path)
    is_sentencepiece = vocabulary_path.endswith(".model")

    def count_batch(texts: pa.Array) -> pa.StructArray:
        words, offsets = split_words(texts)
        piece_counts = (
            _get_piece_count_cache(vocabulary.value, is_sentencepiece)
            .lookup(words)
            .to_numpy()
        )
        n_unknown = segment_sums(piece_counts == 0, offsets)
        counts = [
            np.diff(offsets),
            segment_sums(piece_counts, offsets) + n_unknown,
            n_unknown,
        ]
        return pa.StructArray.from_arrays(counts, fields=list(_COUNTS_TYPE))

    return with_struct_fields(
        docs,
        apply_arrow_batched(
            count_batch, _COUNTS_TYPE, whole_text(), slice_bytes=LOOKUP_BYTES
        ),
    )
