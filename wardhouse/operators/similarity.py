"""Exact string similarity join for edit distances up to two, using equi-joins.

Two strings are within two edits if and only if both match one *pattern* ``prefix ? middle ? suffix``,
where each ``?`` matches zero or one character. Trying every position would generate millions of
patterns for a long string. However, the first edit can be assumed to follow the longest common
prefix, and the last to precede the longest common suffix. A string therefore needs patterns only at
its *branch points*, the few positions where it diverges from some string on the other side.

Long, similar strings have many branch points from both ends, and their cross product would cost
more than comparing the strings directly. Any two strings diverge at exactly one forward branch point,
so each of these uses the cheaper strategy: pattern matching, or comparing the pairs that diverge there.

Most candidate prefixes, edit spans and patterns match no query. Bloom filters drop those before
each shuffle, and the exact joins that follow remove the false positives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.execution import (
    repartition_for_compute,
    filter_without_recompute,
)
from wardhouse.sources.scratch import materialize, materialize_with_metric

BLOCK = 64
CHARACTERS_PER_TASK = 10_000
MAX_FILTER_WORDS = 1 << 20


def _apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, hash_col: str, num_items: int
) -> DataFrame:
    """Keep rows whose ``hash_col`` may be among the ``num_items`` hashes in ``build_df``, without shuffling ``df``.

    Each hash sets three bits of one long. The filter has 16 bits per hash, up to ``MAX_FILTER_WORDS``
    longs. False positives are possible.
    """
    word = F.expr(
        f"pmod(shiftright({hash_col}, 18), {min(num_items // 4 + 1, MAX_FILTER_WORDS)}) AS word"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitset = build_df.groupBy(word).agg(F.expr(f"bit_or({mask}) AS bits"))
    return (
        df.select("*", word)
        .join(F.broadcast(bitset), "word")
        .filter(f"({mask}) & ~bits = 0")
        .drop("word", "bits")
    )


def _hash_prefixes(texts: DataFrame) -> DataFrame:
    """Hash every prefix of each string and of its reverse, with the ``next`` character code, or -1 at the end.

    The text preceding a block is hashed once per block, which keeps long strings cheap.
    """
    passthrough_columns = ("text_no", "side", "backwards")
    return (
        texts.selectExpr(
            "text_no",
            "side",
            "posexplode(array(text, reverse(text))) AS (backwards, text)",
        )
        .selectExpr("*", f"explode(sequence(0, length(text), {BLOCK})) AS start")
        .selectExpr(
            *passthrough_columns,
            "start",
            "xxhash64(backwards, left(text, start)) AS lead",
            f"substring(text, start + 1, {BLOCK}) AS block",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(length(block), {BLOCK - 1}))) AS offset"
        )
        .selectExpr(
            *passthrough_columns,
            "start + offset AS position",
            "xxhash64(lead, left(block, offset)) AS prefix",
            "if(offset < length(block), ascii(substring(block, offset + 1, 1)), -1) AS next",
        )
    )


def _find_branching_prefixes(texts: DataFrame, query_prefix_count: int) -> DataFrame:
    """Return the prefixes where a query and a candidate diverge, with each side's min and max next character."""
    bound_aggs = [
        F.expr(f"{bound}(if(side = '{side}', next, NULL)) AS {side}_{bound}")
        for side in ("candidate", "query")
        for bound in ("min", "max")
    ]
    shared_prefixes = _apply_bloom_filter(
        _hash_prefixes(texts),
        _hash_prefixes(texts.filter("side = 'query'")),
        "prefix",
        query_prefix_count,
    )
    next_char_ranges = shared_prefixes.groupBy("prefix").agg(*bound_aggs)
    return next_char_ranges.filter(
        "candidate_min <> query_max OR candidate_max <> query_min"
    )


def _build_prefix_rows(texts: DataFrame, query_prefix_count: int) -> DataFrame:
    """Return one row per string and forward branch point.

    Each row has the ``next`` character and, in ``tails``, all of the string's branching suffixes.
    """
    diverges_from = {
        side: f"next <> {side}_min OR next <> {side}_max"
        for side in ("candidate", "query")
    }
    branching_prefixes, prefix_count = materialize_with_metric(
        _find_branching_prefixes(texts, query_prefix_count), F.count("*")
    )
    branch_points = (
        _apply_bloom_filter(
            _hash_prefixes(texts), branching_prefixes, "prefix", prefix_count
        )
        .join(branching_prefixes, "prefix")
        .filter(
            f"if(side = 'query', {diverges_from['candidate']}, {diverges_from['query']})"
        )
        .groupBy("text_no", "side")
        .agg(
            F.expr(
                "collect_list(struct(position AS length, prefix, next)) FILTER (WHERE backwards = 0) AS heads"
            ),
            F.expr(
                "collect_list(struct(position AS length, prefix)) FILTER (WHERE backwards = 1) AS tails"
            ),
        )
    )
    return materialize(branch_points).selectExpr(
        "text_no", "side", "tails", "inline(heads)"
    )


def _compared_branches(heads: DataFrame) -> DataFrame:
    """Return the branches ``prefix, next`` to compare directly, with their string counts per side.

    A branch point qualifies if it has no more pairs than edit spans.
    """
    branches = heads.groupBy("prefix", "next").agg(
        F.expr("double(count_if(side = 'query')) AS queries"),
        F.expr("count_if(side = 'candidate') AS candidates"),
        F.expr("sum(size(tails) + 1) AS cuts"),
    )
    query_count, candidate_count, same_branch_pairs, span_count = (
        F.sum(F.expr(count_expr)).over(Window.partitionBy("prefix"))
        for count_expr in ("queries", "candidates", "queries * candidates", "cuts")
    )
    return materialize(
        branches.withColumn(
            "compared", query_count * candidate_count - same_branch_pairs <= span_count
        ).filter("compared")
    )


def _pairs(heads: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the ``text_no, candidate_no`` pairs that diverge at ``branches``, with their common prefix ``length``."""
    candidate_branches = branches.filter("candidates > 0").selectExpr(
        "prefix", "next AS other"
    )
    candidates = heads.filter("side = 'candidate'").selectExpr(
        "prefix", "next AS other", "text_no AS candidate_no"
    )
    diverging_queries = (
        heads.filter("side = 'query'")
        .join(candidate_branches, "prefix")
        .filter("next <> other")
    )
    return diverging_queries.join(candidates, ["prefix", "other"]).select(
        "text_no", "candidate_no", "length"
    )


def _find_edit_spans(heads: DataFrame) -> DataFrame:
    """Return the spans that may contain a string's two edits, each between a branching prefix and suffix.

    ``ends`` is a hash of both. Each prefix is also emitted without a suffix, for edits at that single position.
    """
    return heads.selectExpr(
        "*", "explode(array_append(tails, NULL)) AS tail"
    ).selectExpr(
        "text_no",
        "length AS head_length",
        "tail.length AS tail_length",
        "xxhash64(prefix, tail.prefix) AS ends",
    )


def _edit_pattern_exprs(edits_expr: str, *segments: str) -> list[str]:
    forward_args = ", ".join(segments)
    reversed_args = ", ".join(reversed(segments))
    return [
        f"{edits_expr} AS edits",
        f"xxhash64({forward_args}) AS hash",
        f"xxhash64(0, {reversed_args}) AS second_hash",
    ]


def _patterns(texts: DataFrame, edit_spans: DataFrame, id_col: str) -> DataFrame:
    """Generate the patterns for each string's edit spans, as an ``edits`` count and a 128-bit hash.

    A gap is the number of characters a wildcard consumes, or null if there is no wildcard.
    """
    with_wildcards = (
        edit_spans.join(texts, "text_no")
        .selectExpr("*", "explode(array(0, 1)) AS first_gap")
        .selectExpr(
            "*",
            "explode(nvl2(tail_length, array(0, 1), array(0, 1, NULL))) AS last_gap",
        )
        .selectExpr(
            "*", "length(text) - head_length - first_gap - nvl(last_gap, 0) AS room"
        )
        .selectExpr("*", "nvl(tail_length, room) AS kept")
        .filter("kept BETWEEN 0 AND room")
    )
    prefix = "left(text, head_length)"
    suffix = "right(text, kept)"
    middle = "substring(text, head_length + first_gap + 1, room - kept)"
    return with_wildcards.selectExpr(
        id_col,
        "ends",
        *_edit_pattern_exprs("nvl2(last_gap, 2, 1)", prefix, middle, suffix),
    )


def _match_by_pattern(
    queries: DataFrame, candidates: DataFrame, heads: DataFrame, tasks: float
) -> DataFrame:
    query_patterns = _patterns(
        queries, _find_edit_spans(heads.filter("side = 'query'")), "text_no"
    )
    query_patterns, pattern_count = materialize_with_metric(
        query_patterns, F.count("*")
    )
    # Hashing a pattern reads the whole string, so skip candidate edit spans that no query shares.
    shared_spans = _apply_bloom_filter(
        _find_edit_spans(heads.filter("side = 'candidate'")),
        query_patterns,
        "ends",
        pattern_count,
    )
    candidate_patterns = _patterns(
        candidates, repartition_for_compute(shared_spans, "text_no", tasks=tasks), "id"
    )
    join_keys = ["hash", "second_hash", "edits"]
    min_ids = (
        _apply_bloom_filter(candidate_patterns, query_patterns, "hash", pattern_count)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("id"))
    )
    return min_ids.join(query_patterns, join_keys).select("text_no", "id", "edits")


def _match_by_comparison(
    queries: DataFrame, candidates: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compare each pair after stripping its common prefix and suffix, which leaves two edits only at the ends.

    Spark's ``levenshtein`` would take quadratic time on long strings, even with a threshold.
    """
    candidate_texts = candidates.selectExpr(
        "text_no AS candidate_no", "text AS other", "id"
    )
    probe_length = "(found + shiftleft(1, power))"
    common_suffix_length = f"""aggregate(
        sequence(int(log2(room + 1)), 0), 0,
        (found, power) -> if({probe_length} <= room AND endswith(text, right(other, {probe_length})), {probe_length}, found)
    ) AS tail"""
    stripped = [
        f"substr({name}, length + 1, length({name}) - length - tail) AS {name}"
        for name in ("text", "other")
    ]
    variants = [
        f"array({name}, substr({name}, 2), left({name}, length({name}) - 1), substr({name}, 2, length({name}) - 2))"
        for name in ("text", "other")
    ]
    edits_expr = f"if(greatest(length(text), length(other)) = 1, 1, if(arrays_overlap({', '.join(variants)}), 2, NULL))"
    text_pairs = (
        pairs.join(queries.select("text_no", "text"), "text_no")
        .join(candidate_texts, "candidate_no")
        .selectExpr("*", "least(length(text), length(other)) - length AS room")
        .selectExpr("*", common_suffix_length)
        .selectExpr("text_no", "id", *stripped)
    )
    return filter_without_recompute(
        text_pairs.selectExpr("text_no", "id", f"{edits_expr} AS edits"),
        "edits IS NOT NULL",
    )


def find_closest_within_two_edits(
    queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each distinct query ``text``, return the ``id`` and ``edit_distance`` of the closest candidate.

    Candidates have ``id`` and ``text``. An edit inserts, deletes or replaces one code point. Ties are
    broken by lowest id, and queries with no candidate within two edits are excluded. Queries that
    match a candidate exactly are resolved directly and skip the search.
    """
    texts = (
        queries.selectExpr("text", "'query' AS side")
        .unionByName(
            candidates.selectExpr("text", "'candidate' AS side", "id"),
            allowMissingColumns=True,
        )
        .groupBy("text")
        .agg(
            F.min("id").alias("id"),
            F.expr("any(side = 'query') AS asked"),
            F.expr("if(any(side = 'candidate'), 'candidate', 'query') AS side"),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    size_metrics = F.struct(
        F.expr(f"nvl(sum(length(text)), 0) / {CHARACTERS_PER_TASK}"),
        F.expr("nvl(sum(2 * (length(text) + 1) * int(side = 'query')), 0)"),
    )
    texts, (tasks, query_prefix_count) = materialize_with_metric(texts, size_metrics)
    exact_matches = texts.filter("asked AND side = 'candidate'").selectExpr(
        "text", "id", "0 AS edit_distance"
    )
    texts = repartition_for_compute(texts, "text_no", tasks=tasks)
    queries = texts.filter("side = 'query'")
    candidates = texts.filter("side = 'candidate'")
    heads = _build_prefix_rows(texts, query_prefix_count)
    branches = _compared_branches(heads)
    pairs = repartition_for_compute(
        _pairs(heads, branches), "text_no", "candidate_no", tasks=tasks
    )
    return (
        _match_by_pattern(
            queries, candidates, heads.join(branches, "prefix", "left_anti"), tasks
        )
        .unionByName(_match_by_comparison(queries, candidates, pairs))
        .groupBy("text_no")
        .agg(F.expr("min(struct(edits, id)) AS best"))
        .join(queries.select("text_no", "text"), "text_no")
        .selectExpr("text", "best.id", "best.edits AS edit_distance")
        .unionByName(exact_matches)
    )
