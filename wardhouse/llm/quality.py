"""Quality rules that reject documents that are too short or too repetitive."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import apply_arrow_batched, whole_text, with_struct_fields
from wardhouse.llm.suffix_array import repeat_lengths
from wardhouse.llm.words import to_char_spans, split_words, segment_sums

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
    "longest_repeat",
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_METRICS_TYPE = pa.struct(
    {**dict.fromkeys(_COUNT_COLUMNS, pa.int64()), "repeated_spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in short
    repeats. A passage is a repeat of at least ``passage_words`` words. Passages may cover up to
    ``max_covered_fraction`` of the characters in words, and no repeat may exceed ``max_repeat_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def _repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any repeat of at least ``min_length``."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(positions + lengths * (lengths >= min_length)) > positions
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mask_to_spans(covered: np.ndarray, text: bytes) -> list[tuple[int, int]]:
    if not covered.any():
        return []
    boundaries = np.flatnonzero(np.diff(covered, prepend=False))
    return to_char_spans(boundaries.reshape(-1, 2).tolist(), text.decode())


def _measure(passage_words: int, texts: pa.Array) -> pa.StructArray:
    """Compute metrics for a batch with a single suffix array, giving each text a disjoint alphabet and an end sentinel."""
    words, word_bounds = split_words(texts)
    n_words = np.diff(word_bounds)
    bounds = word_bounds + np.arange(len(word_bounds))
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, word_bounds[1:], 0
    )
    word_lengths = np.insert(pc.utf8_length(words).to_numpy(), word_bounds[1:], 0)
    match_lengths = repeat_lengths(
        np.repeat(np.arange(len(texts)) << 32, n_words + 1) + word_ids
    )
    in_passage = _repeat_coverage_mask(match_lengths, passage_words)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    metrics = [
        n_words,
        segment_sums(word_lengths, bounds),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        list(map(_count_duplicate_lines, raw_texts)),
        segment_sums(_repeat_coverage_mask(match_lengths, SHORT_REPEAT_WORDS), bounds),
        segment_sums(word_lengths * in_passage, bounds),
        np.maximum.reduceat(match_lengths, bounds[:-1]),
        pa.array(
            map(_mask_to_spans, np.split(in_passage, bounds[1:-1]), raw_texts),
            _SPANS_TYPE,
        ),
    ]
    return pa.StructArray.from_arrays(metrics, fields=list(_METRICS_TYPE))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a sequence of words that
    occurs at least twice in the same text; all occurrences count, including overlapping ones.

    - ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the count of ``SYMBOLS`` characters
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in repeats of three words or more
    - ``repeated_spans``: the union of the repeated passages, in code points with exclusive ends;
      ``covered_chars``, the code points in their words; ``longest_repeat``, in words
    - ``base_failed``: whether any base rule fails; ``kept``: whether all rules pass

    Thresholds are inclusive. A null or empty text has zero for every metric and fails as too
    short. Rows are evaluated independently, so duplicate rows get the same result.
    """
    with_metrics = with_struct_fields(
        docs,
        apply_arrow_batched(
            partial(_measure, rules.passage_words), _METRICS_TYPE, whole_text()
        ),
    )
    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    coverage_ok = F.col("covered_chars") <= rules.max_covered_fraction * F.col(
        "word_chars"
    )
    passes_all_rules = (
        ~base_failed & coverage_ok & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    )
