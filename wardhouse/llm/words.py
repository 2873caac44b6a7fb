"""Vectorised helpers for word-level processing of text batches."""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MAX_CACHED_WORDS = 2_000_000
# Each lookup scans the entire cache, so use large batches to amortise the cost.
LOOKUP_BYTES = 4 << 20
_NEW_WORDS_PER_BATCH = 1 << 18


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and each repeat's zero-based position within its group."""
    offsets = lengths_to_offsets(counts)
    # A cumulative count of segment ends is faster than ``np.repeat`` for short, uneven segments.
    parent_indices = np.cumsum(np.bincount(offsets[1:])[:-1])
    return parent_indices, np.arange(len(parent_indices)) - offsets[parent_indices]


def segment_sums(values, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all ``WORD`` matches and the offsets delimiting each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0)
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def to_char_spans(
    word_spans: list[tuple[int, int]], text: str, pattern: re.Pattern = WORD
) -> list[tuple[int, int]]:
    """Convert spans from word offsets to code point offsets in the text."""
    match_spans = (
        [match.span() for match in pattern.finditer(text)] if word_spans else []
    )
    return [
        (match_spans[start][0], match_spans[end - 1][1]) for start, end in word_spans
    ]


def _to_string_list(words: pa.Array) -> list[str]:
    """Convert to a list of strings. Several times faster than ``to_pylist``, which creates a scalar per word."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Memoises an expensive per-word function in Arrow arrays. The cache is cleared when it exceeds its capacity."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        value_type: pa.DataType,
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._compute = compute
        self._result = value_type
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), pa.array(
            [], self._result
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, computing and inserting any missing entries."""
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        missing = np.flatnonzero(cache_indices < 0)
        if len(missing):
            new_words = distinct_words.take(missing)
            new_values = [
                pa.array(
                    self._compute(
                        _to_string_list(new_words.slice(start, _NEW_WORDS_PER_BATCH))
                    ),
                    self._result,
                )
                for start in range(0, len(new_words), _NEW_WORDS_PER_BATCH)
            ]
            cache_indices[missing] = len(self._words) + np.arange(len(missing))
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays([self._values, *new_values])
        return cache_indices

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        if len(self._words) > self._capacity:
            self._forget()
        encoded = words.cast(pa.string()).dictionary_encode()
        # Arrow's allocator would otherwise retain each step's large buffers, which later allocations cannot reuse.
        pa.default_memory_pool().release_unused()
        cache_indices = self._places(encoded.dictionary)
        pa.default_memory_pool().release_unused()
        return self._values.take(cache_indices[encoded.indices.to_numpy()])
