"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    apply_arrow_batched,
    text_digest,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from wardhouse.llm.words import to_char_spans, merge_spans
from wardhouse.sources.scratch import materialize

WINDOW_WORDS = 10
# Each window in an automaton takes about 3 kB of Python worker memory.
WINDOWS_PER_AUTOMATON = 100_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
        }
    )
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": _SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)

# (item id, normalised window) pairs.
_Windows = tuple[tuple[str | None, bytes], ...]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _pad_words(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return b" %b " % b" ".join(words)


class _BenchmarkScanner:
    """Aho-Corasick matcher for one chunk of benchmark windows."""

    def __init__(self, windows: _Windows):
        item_ids_by_window = defaultdict(set)
        for item_id, window in windows:
            item_ids_by_window[window].add(item_id)
        self._holders = [
            tuple(item_ids - {None}) for item_ids in item_ids_by_window.values()
        ]
        self._widths = np.array(
            [window.count(b" ") - 1 for window in item_ids_by_window]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(item_ids_by_window):
            self._automaton.add_word(window.decode("latin-1"), window_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes, prior_findings: dict | None) -> tuple:
        """Return the ``_FINDINGS_TYPE`` fields for one text, merged with prior findings from other automata."""
        words = _words(text)
        normalised = _pad_words(words)
        spans = (
            [
                (span["first_word"], span["end_word"])
                for span in prior_findings["hit_spans"]
            ]
            if prior_findings
            else []
        )
        item_ids = set(prior_findings["item_ids"] if prior_findings else ())
        if self._holders and (
            matches := list(self._automaton.iter(normalised.decode("latin-1")))
        ):
            end_offsets, window_ids = np.array(matches).T
            end_words = np.searchsorted(
                np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" ")),
                end_offsets,
            )
            spans += zip(
                (end_words - self._widths[window_ids]).tolist(), end_words.tolist()
            )
            item_ids.update(
                *(self._holders[window_id] for window_id in np.unique(window_ids))
            )
        spans = merge_spans(spans)
        hit_spans = [
            (*char_span, *span)
            for char_span, span in zip(
                to_char_spans(spans, text.decode(), _WORD), spans
            )
        ]
        return (
            len(words),
            sum(end - start for start, end in spans),
            hit_spans,
            sorted(item_ids),
        )


@lru_cache(maxsize=1)
def _get_scanner(windows: _Windows) -> _BenchmarkScanner:
    return _BenchmarkScanner(windows)


def _iter_benchmark_windows(
    benchmark: DataFrame, text_columns: Sequence[str], window_words: int
) -> Iterator[tuple[str | None, bytes]]:
    """Yield every ``(item_id, window)`` pair, fetching the benchmark one partition at a time."""
    texts = F.explode(F.array(*map(whole_text, text_columns)))
    for item_id, text in (
        benchmark.select(F.col("item_id").cast("string"), texts)
        .distinct()
        .toLocalIterator()
    ):
        words = _words(text.encode())
        for start in range(min(len(words), max(len(words) - window_words + 1, 1))):
            yield item_id, _pad_words(words[start : start + window_words])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_windows: int = WINDOWS_PER_AUTOMATON,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark's ``text_columns``, such as question and answer.

    Texts are compared word by word, ignoring ASCII case, punctuation and whitespace. A window is
    ``window_words`` consecutive words of a benchmark text, or the entire text if it is shorter.

    Added columns:

    - ``n_words``: the number of words in the document
    - ``n_hit``: the number of words covered by a matching window
    - ``hit_spans``: the runs of matched words, as code point offsets in the original text and as
      word offsets, both end-exclusive
    - ``item_ids``: the ``item_id`` of every item with a matching window, as sorted distinct strings
    - ``contaminated``: whether any window matched

    Null and empty texts have no words, in either input. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate items count once; duplicate documents are each scanned.

    The corpus is scanned once, without a shuffle. A benchmark with more than ``automaton_windows``
    windows needs one extra scan per additional automaton, plus one join to merge their hits.
    """
    windows = _iter_benchmark_windows(benchmark, text_columns, window_words)
    chunks = iter(lambda: tuple(islice(windows, automaton_windows)), ())

    def build_findings_column(chunk: _Windows, prior_findings: Column) -> Column:
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(chunk)

        def scan_batch(texts: pa.Array, prior_batch: pa.Array) -> list:
            scanner = _get_scanner(broadcast_windows.value)
            return list(
                map(
                    scanner.scan,
                    texts.cast(pa.binary()).to_pylist(),
                    prior_batch.to_pylist(),
                )
            )

        return apply_arrow_batched(
            scan_batch, _FINDINGS_TYPE, whole_text(), prior_findings
        )

    def find_hits(chunk: _Windows) -> DataFrame:
        scanned = with_struct_fields(
            docs.select("text"), build_findings_column(chunk, null_findings)
        ).filter("n_hit > 0")
        return materialize(
            scanned.select(text_digest().alias(digest_col), "hit_spans", "item_ids")
        )

    digest_col = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    null_findings = F.lit(None).cast("boolean")
    first_chunk = next(chunks, ())
    if extra_hits := list(map(find_hits, chunks)):
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        ]
        hits_by_digest = (
            reduce(DataFrame.union, extra_hits)
            .groupBy(digest_col)
            .agg(F.struct(*agg_exprs).alias(prior_col))
        )
        joined = docs.withColumn(digest_col, text_digest()).join(
            hits_by_digest, digest_col, "left"
        )
        scanned = with_struct_fields(
            joined, build_findings_column(first_chunk, F.col(prior_col))
        ).drop(digest_col, prior_col)
    else:
        scanned = with_struct_fields(
            docs, build_findings_column(first_chunk, null_findings)
        )
    return scanned.withColumn("contaminated", F.col("n_hit") > 0)
