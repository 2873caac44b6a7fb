"""Weighted shingle sets and MinHash signatures, based on Christiani, "DartMinHash" (2020).

Each element seeds a set of pseudorandom points (darts) in the weight-rank plane. A dart hits a set
if it falls below the set's weight for that element. Darts are hashed to signature positions, and
each position keeps the hit with the minimum rank. Two signatures match at a position with
probability equal to the weighted Jaccard similarity of their sets. Only low-rank darts are
generated, so a length-k signature of an n-element set costs O(n + k log k), not O(n * k log k).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardhouse.llm.words import lengths_to_offsets, expand_counts, split_words

# Small enough for a batch's darts to fit in the CPU cache.
_ELEMENTS_PER_BATCH = 1 << 12
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The dart count in a unit-area cell is Poisson(1). This is its inverse CDF, indexed by a 16-bit value.
_DARTS_PER_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class WeightedSets(NamedTuple):
    """A batch of weighted sets as parallel arrays. ``owners`` holds each element's set index, sorted ascending."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def splitmix64(seeds: np.ndarray, indices) -> np.ndarray:
    """Return the outputs at ``indices`` of the SplitMix64 generators initialised with ``seeds``."""
    mixed = seeds + (np.atleast_1d(indices).astype(np.uint64) + 1) * _SPLITMIX_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def _to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed, lower-cased word shingles, weighted by frequency.

    A text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words, word_offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _SPLITMIX_GAMMA
            + padded[offset : offset + len(rolling_hashes)]
        )

    counts = np.maximum(np.diff(word_offsets) - shingle_size + 1, 1)
    starts = word_offsets[:-1] + np.arange(len(texts)) * shingle_size
    shingles = np.concatenate(
        [
            np.sort(rolling_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[lengths_to_offsets(counts)] = True
    run_offsets = np.flatnonzero(is_run_start)
    return WeightedSets(
        np.repeat(np.arange(len(texts)), counts)[run_offsets[:-1]],
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _generate_darts(
    sets: WeightedSets, prev_limits: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rank of each dart in cells starting in ``[prev_limits, rank_limits)``.

    The weight axis is split into regions that double in width, and each region into unit-area
    cells. A dart beyond the element's weight is a miss and gets an infinite rank.
    """
    element_idx, levels = expand_counts(
        np.ceil(np.log2(np.maximum(sets.weights, 1))).astype(np.int64) + 1
    )
    widths = (1 << np.maximum(levels - 1, 0)).astype(float)
    hit_fraction = sets.weights[element_idx] / widths - (levels > 0)
    set_idx = sets.owners[element_idx]
    start_rows, end_rows = (
        np.ceil(limits[set_idx] * widths).astype(np.int64)
        for limits in (prev_limits, rank_limits)
    )

    regions, rows = expand_counts(end_rows - start_rows)
    rows += start_rows[regions]
    cell_hashes = splitmix64(
        splitmix64(sets.elements[element_idx], levels)[regions], rows
    )
    cells, dart_idx = expand_counts(_DARTS_PER_CELL[(cell_hashes >> 48).view(np.int64)])
    dart_hashes = splitmix64(cell_hashes[cells], dart_idx)
    regions = regions[cells]
    ranks = (rows[cells] + _to_uniform(dart_hashes)) / widths[regions]

    may_miss = np.flatnonzero((hit_fraction < 1)[regions])
    ranks[
        may_miss[
            _to_uniform(splitmix64(dart_hashes[may_miss], 0))
            >= hit_fraction[regions[may_miss]]
        ]
    ] = np.inf
    return set_idx[regions], dart_hashes, ranks


def minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one row of ``num_hashes`` 64-bit values per set. Sets must be non-empty and weights positive.

    Each set's rank limit is raised until every signature position has a dart below it. No dart is
    generated twice.
    """
    rank_scale = num_hashes / np.bincount(sets.owners, sets.weights)
    prev_limits = np.zeros_like(rank_scale)
    rank_limits = rank_scale * (math.log(num_hashes) + 1)
    min_ranks = np.full((len(rank_limits), num_hashes), np.inf)
    while len(sets.owners):
        for start in range(0, len(sets.owners), _ELEMENTS_PER_BATCH):
            batch = WeightedSets(
                *(array[start : start + _ELEMENTS_PER_BATCH] for array in sets)
            )
            set_idx, dart_hashes, ranks = _generate_darts(
                batch, prev_limits, rank_limits
            )
            flat_idx = set_idx * num_hashes + (
                (dart_hashes & 0xFFFFFF) * num_hashes >> 24
            ).view(np.int64)
            np.minimum.at(min_ranks.reshape(-1), flat_idx, ranks)
        is_pending = (min_ranks.max(axis=1) >= rank_limits)[sets.owners]
        sets = WeightedSets(*(array[is_pending] for array in sets))
        prev_limits = rank_limits
        rank_limits = rank_limits + 2 * rank_scale
    return min_ranks.view(np.uint64)


def band_hashes(sets: WeightedSets, num_bands: int, band_width: int) -> np.ndarray:
    """Return one row per set, containing a hash of each LSH band of its signature."""
    mixed = splitmix64(
        minhash_signatures(sets, num_bands * band_width),
        np.arange(num_bands * band_width),
    )
    return mixed.reshape(-1, num_bands, band_width).sum(axis=2).view(np.int64)
