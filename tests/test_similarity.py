"""Tests for fuzzy matching within edit distance 2, compared with Spark's levenshtein over all pairs."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.task_metrics import collect_task_metrics
from wardhouse.operators import similarity
from wardhouse.operators.similarity import find_closest_within_two_edits


def apply_random_edits(rng, text, alphabet):
    for _ in range(rng.randrange(5)):
        position = rng.choice(
            [
                0,
                len(text),
                rng.randint(0, len(text)),
                min(len(text), rng.choice([63, 64, 65])),
            ]
        )
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.fixture(params=["cheaper way", "patterns only"])
def either_way(request, monkeypatch):
    """Run the test again with pattern matching forced, since small inputs mostly use pairwise comparison."""
    if request.param == "patterns only":
        original_fn = similarity._compared_branches
        monkeypatch.setattr(
            similarity, "_compared_branches", lambda df: original_fn(df).limit(0)
        )


@pytest.fixture
def match_and_count(spark, monkeypatch):
    """Provide a matcher over enumerated candidates that returns the matches and the total pattern and pair count."""
    intermediate_dfs = []
    for name in ("_patterns", "_pairs"):
        step = getattr(similarity, name)
        monkeypatch.setattr(
            similarity,
            name,
            lambda *args, step=step: intermediate_dfs.append(step(*args))
            or intermediate_dfs[-1],
        )

    def run_matching(queries, candidates):
        intermediate_dfs.clear()
        matches_df = find_closest_within_two_edits(
            spark.createDataFrame(zip(queries), "text string"),
            spark.createDataFrame(enumerate(candidates), "id long, text string"),
        )
        return matches_df.collect(), sum(df.count() for df in intermediate_dfs)

    return run_matching


def test_long_near_duplicate_names_cost_less_than_twice_all_pairs(match_and_count):
    rng = random.Random(1)
    base_text = "".join(rng.choices("abcdefgh ", k=2000))
    names = [
        f"{base_text[:position]}#{base_text[position + 1 :]}"
        for position in rng.sample(range(0, 2000, 3), 200)
    ]
    matches, intermediate_row_count = match_and_count(names[:100], names[100:])
    assert_same_rows(matches, [(name, 0, 2) for name in names[:100]])
    assert intermediate_row_count < 2 * 100 * 100


def test_matching_typical_names_scales_subquadratically(match_and_count):
    def count_intermediate_rows(name_count):
        rng = random.Random(name_count)
        names = [
            f"{''.join(rng.choices('abcdefghijklmnop', k=9))} general hospital"
            for _ in range(name_count)
        ]
        matches, intermediate_row_count = match_and_count(
            [name.replace("general", "genral") for name in names], names
        )
        assert [row.edit_distance for row in matches] == [1] * name_count
        return intermediate_row_count

    assert count_intermediate_rows(4000) < 2 * 4 * count_intermediate_rows(1000)


def test_shuffle_volume_is_bounded_for_unmatched_candidates(
    spark, tmp_path, many_partitions
):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(1000)]
    queries_df = spark.createDataFrame(
        [(names[0],), (f"#{names[1][1:-1]}#",)], "text string"
    )
    candidates_df = spark.createDataFrame(enumerate(names), "id long, text string")
    matches = []
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: matches.extend(
            find_closest_within_two_edits(queries_df, candidates_df).collect()
        ),
    )
    assert sorted(row[1:] for row in matches) == [(0, 0), (1, 2)]
    assert sum(task.rows_shuffled for task in tasks) < 40 * len(names)


def test_closest_match_equals_brute_force_result(spark, many_partitions, either_way):
    # Synthetic strings over small alphabets produce many repeated characters, ties and near matches.
    rng = random.Random(8)
    alphabet = "ab😀é"
    base_texts = ["", "a", "aaaaaaaa", "a" * 64, "ab" * 64]
    base_texts += [
        "".join(rng.choices(alphabet, k=length))
        for length in [3, 5, 6, 8, 9, 12, 20] * 8 + [64, 130, 700]
    ]
    candidates = [
        (str(rng.randrange(500)), apply_random_edits(rng, base_text, alphabet))
        for base_text in base_texts * 3
    ]
    queries = [
        (apply_random_edits(rng, text, alphabet),) for _, text in candidates * 3
    ] + [("",), ("\0",), ("zzzz",)]
    queries = spark.createDataFrame(queries, "text string")
    candidates = spark.createDataFrame(candidates, "id string, text string")

    expected = spark.sql(
        """
        SELECT text, best.id, best.distance FROM (
            SELECT q.text, min(struct(levenshtein(q.text, c.text) AS distance, c.id)) AS best
            FROM {queries} q JOIN {candidates} c ON abs(length(q.text) - length(c.text)) <= 2
            GROUP BY q.text
        ) WHERE best.distance <= 2
        """,
        queries=queries,
        candidates=candidates,
    ).collect()
    assert {row.distance for row in expected} == {0, 1, 2}
    assert_same_rows(
        find_closest_within_two_edits(queries, candidates).collect(), expected
    )


def test_every_variant_within_two_edits_matches_its_only_candidate(spark, either_way):
    word = "aabca"

    def generate_single_edits(text):
        splits = [
            (text[:position], text[position + num_deleted :])
            for position in range(len(text) + 1)
            for num_deleted in (0, 1)
        ]
        return {
            prefix + replacement + suffix
            for prefix, suffix in splits
            for replacement in ("", "a", "z")
        }

    single_edits = generate_single_edits(word)
    distances = (
        {text: 2 for variant in single_edits for text in generate_single_edits(variant)}
        | dict.fromkeys(single_edits, 1)
        | {word: 0}
    )

    def map_to_disjoint_alphabet(text, index):
        return "".join(
            chr(0x4E00 + 26 * index + ord(letter) - ord("a")) for letter in text
        )

    queries = [
        (map_to_disjoint_alphabet(text, index),) for index, text in enumerate(distances)
    ]
    candidates = [
        (str(index), map_to_disjoint_alphabet(word, index))
        for index in range(len(distances))
    ]
    matches_df = find_closest_within_two_edits(
        spark.createDataFrame(queries, "text string"),
        spark.createDataFrame(candidates, "id string, text string"),
    )
    expected = [
        (*queries[index], str(index), distance)
        for index, distance in enumerate(distances.values())
    ]
    assert_same_rows(matches_df.collect(), expected)
