"""Test DartMinHash similarity estimates and check near-duplicate classes against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    prose,
    with_extra_columns,
    random_words,
)
from wardhouse.llm import dart_minhash, near_duplicates, queries
from wardhouse.llm.dart_minhash import WeightedSets, minhash_signatures
from wardhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)


def brute_force_classes(texts):
    def count_shingles(text):
        tokens = (text or "").lower().encode().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )

    counts, classes = list(map(count_shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = sum(
            min(counts[i][key], counts[j][key])
            for key in counts[i].keys() & counts[j].keys()
        )
        if 5 * intersection_size >= 4 * (
            counts[i].total() + counts[j].total() - intersection_size
        ):
            min_label, max_label = sorted((classes[i], classes[j]))
            classes = [min_label if label == max_label else label for label in classes]
    return classes


def apply_random_edits(rng, tokens, n_edits):
    edit_positions = rng.sample(range(len(tokens)), n_edits)
    return [
        f"x{rng.random()}" if position in edit_positions else token
        for position, token in enumerate(tokens)
    ]


def make_near_duplicate_texts():
    """Generate clusters of edited copies, a chain of incremental edits, and texts that share only a passage."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(rng, random_words(seed, 120), rng.randrange(6))
        for seed in [1] * 70 + [2] * 12 + [*range(3, 23)] * 2
    ]
    texts.append(random_words(30, 120))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        random_words(40, 80) + random_words(100 + i // 2, 5 + i) for i in range(40)
    ]
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


@pytest.mark.parametrize("scale", [0.01, 1, 1000])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(4)
    elements = rng.integers(0, 2**64, 30, np.uint64)
    weights_a = rng.uniform(0.5, 6, 30) * scale
    for weights_b in (
        weights_a,
        weights_a * 0.8,
        weights_a * 4,
        rng.permutation(weights_a),
    ):
        signature_a, signature_b = minhash_signatures(
            WeightedSets(
                np.repeat([0, 1], 30), np.tile(elements, 2), np.r_[weights_a, weights_b]
            ),
            4000,
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert (signature_a == signature_b).mean() == pytest.approx(
            similarity, abs=0.03
        )


def test_signatures_contain_minimum_dart_rank_per_bucket():
    rng = np.random.default_rng(6)
    set_ids = np.repeat(np.arange(41), [*rng.integers(1, 60, 40), 10_000])
    sets = WeightedSets(
        set_ids,
        rng.integers(0, 2**64, len(set_ids), np.uint64),
        rng.uniform(0.2, 9, len(set_ids)),
    )
    oversized_rank_limits = 64 * 40 / np.bincount(set_ids, sets.weights)
    dart_set_ids, darts, ranks = dart_minhash._generate_darts(
        sets, np.zeros(41), oversized_rank_limits
    )
    min_ranks = np.full((41, 64), np.inf)
    np.minimum.at(min_ranks, (dart_set_ids, (darts & 0xFFFFFF) * 64 >> 24), ranks)
    assert np.array_equal(minhash_signatures(sets, 64), min_ranks.view(np.uint64))


def test_merging_components_lists_each_node_once(spark):
    components = [(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)]
    edges = spark.createDataFrame([(2, 6), (6, 2), (6, 7), (8, 9)], "a long, b long")
    merged = near_duplicates._merge_components(
        spark.createDataFrame(components, "node long, component long"), edges
    )
    assert_same_rows(
        merged.collect(), [(1, 1), (2, 1), (5, 1), (6, 1), (7, 1), (8, 8), (9, 8)]
    )


def test_classes_match_brute_force(spark):
    threshold_cases = [prose(7, 44), prose(7, 54), prose(8, 43), prose(8, 54)]
    shingle_weight_cases = ["a b c d e " * 10, "a b c d e " * 11, "a b c d e " * 30]
    short_texts = ["two words", "Two\nWORDS", "two other words"]
    long_texts = [prose(9, 60_000), prose(9, 55_000), prose(9, 30_000)]
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *threshold_cases,
        *shingle_weight_cases,
        *short_texts,
        *long_texts,
    ]
    assert [
        row.class_id
        for row in collect_sorted(
            near_duplicate_classes(create_documents(spark, texts))
        )
    ] == brute_force_classes(texts)


def test_splitting_large_buckets_into_blocks_preserves_classes(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_TEXTS", 0)
    texts = make_near_duplicate_texts()
    classes = near_duplicate_classes(
        create_documents(spark, texts), SimilarityConfig(block_texts=2)
    )
    assert [row.class_id for row in collect_sorted(classes)] == brute_force_classes(
        texts
    )


def test_work_is_linear_for_documents_sharing_only_a_template(spark, monkeypatch):
    candidate_row_counts = []
    original_links_within = near_duplicates._links_within
    monkeypatch.setattr(
        near_duplicates,
        "_links_within",
        lambda df, *args: candidate_row_counts.append(df.count())
        or original_links_within(df, *args),
    )
    texts = [
        f"{prose(0, 100)} {prose(seed, 14 + seed % 30)}" for seed in range(1, 2001)
    ]
    classes = near_duplicate_classes(
        create_documents(spark, texts), SimilarityConfig(block_texts=16)
    )
    assert all(row.doc_id == row.class_id for row in classes.collect())
    assert sum(candidate_row_counts) < 4 * len(texts)


def test_keeps_one_row_per_class(spark):
    rows = [
        *[(5, prose(1, 100))] * 2,
        (9, prose(1, 99)),
        (None, prose(1, 98)),
        (5, prose(2, 100)),
        *[(None, prose(3, 100))] * 2,
        (7, None),
        (8, ""),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "digest",
        "class_id",
        "leads",
        "node",
    )
    expected = [
        (5, prose(1, 100)),
        (5, prose(2, 100)),
        (None, prose(3, 100)),
        (7, None),
    ]
    assert_same_rows(
        drop_near_duplicates(docs).collect(),
        [(*row, *["extra"] * 4) for row in expected],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents(spark, [])).collect() == []


def test_sample_corpus_classes_match_brute_force(spark, small_lake):
    docs = collect_sorted(queries.read_table(spark, small_lake, "documents"))
    expected = [
        (row.doc_id, docs[root_index].doc_id)
        for row, root_index in zip(
            docs, brute_force_classes([row.text for row in docs])
        )
    ]
    assert_same_rows(queries.duplicate_classes(spark, small_lake).collect(), expected)
