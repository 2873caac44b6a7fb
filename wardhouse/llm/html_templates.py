"""Infer host page templates, based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

A token's occurrence vector holds its count on each of the host's pages. Tokens generated by the
same part of a template share a vector, while content tokens almost never do. The template therefore
consists of the frequent equivalence classes of tokens with equal vectors, provided they are valid:
their tokens appear in a consistent order, and their occurrences nest within those of other classes.

Each vector is reduced to an order-independent hash, so no single task needs all of a host's pages.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import apply_arrow_batched, whole_text, with_struct_fields
from wardhouse.llm.html_blocks import ROOT, Page
from wardhouse.sources.scratch import materialize

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "is_markup": pa.bool_(),
        "occurrences": pa.int32(),
        "prose": pa.int64(),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "sequence": pa.list_(pa.int64()),
        "tokens": pa.list_(_TOKEN_TYPE),
        "page_prose": pa.int64(),
    }
)
_PLACEMENTS_TYPE = pa.list_(
    pa.struct({"class_id": pa.int64(), "parent_id": pa.int64(), "ordering": pa.int64()})
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for including an equivalence class of tokens in a template.

    A class must contain markup, occur on at least ``min_pages`` distinct pages and ``min_share`` of
    the host's pages, and have the same order and parent on at least ``min_agreement`` of those pages.
    Its text counts as static only if it occurs on at least ``min_text_pages`` pages and makes up at
    most ``max_text_share`` of their prose; pages that share more are duplicates of one article.
    """

    min_pages: int = 2
    min_share: float = 0.1
    min_agreement: float = 0.8
    min_text_pages: int = 4
    max_text_share: float = 0.7


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or an empty string if it has none."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*+)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def _build_outline(source: str) -> tuple:
    """Summarise a page as its token sequence, per-token counts and prose lengths, and total prose length."""
    page = Page(source)
    boilerplate = page.furniture()
    content_blocks = [block for block in page.blocks if block.role not in boilerplate]
    subtree_prose = page.prose_under(content_blocks)
    block_prose = {block.token: block.prose for block in content_blocks}
    token_stats = [
        (
            (token, True, count, subtree_prose[token])
            if token in subtree_prose
            else (token, False, count, count * block_prose.get(token, 0))
        )
        for token, count in Counter(page.sequence).items()
        if token >= 0
    ]
    return page.sequence, token_stats, subtree_prose[ROOT]


def _find_placements(
    sequence: list[int], tokens: list[int], class_ids: list[int]
) -> list[tuple]:
    """Return the id, parent id and token order hash of each class that is ordered and properly nested on a page.

    An occurrence must end before its enclosing class continues. Classes that violate this are dropped.
    """
    class_by_token = dict(zip(tokens, class_ids))
    class_by_token |= {~token: class_id for token, class_id in class_by_token.items()}
    sequence = [token for token in sequence if token in class_by_token]
    class_sizes = Counter(map(class_by_token.get, set(sequence)))
    tokens_by_class = defaultdict(list)
    parents = {}
    misnested = set()
    stack = [None]
    for token in sequence:
        class_id = class_by_token[token]
        seen_tokens, class_size = tokens_by_class[class_id], class_sizes[class_id]
        if len(seen_tokens) % class_size == 0:
            parents.setdefault(class_id, stack[-1])
            stack.append(class_id)
        elif class_id in stack:
            while stack[-1] != class_id:
                misnested.add(stack.pop())
        seen_tokens.append(token)
        if len(seen_tokens) % class_size == 0 and stack[-1] == class_id:
            stack.pop()
    return [
        (class_id, parents[class_id], hash(tuple(seen_tokens[: class_sizes[class_id]])))
        for class_id, seen_tokens in tokens_by_class.items()
        if class_id not in misnested
        and seen_tokens[class_sizes[class_id] :]
        == seen_tokens[: -class_sizes[class_id]]
    ]


def _frequent_classes(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the frequent equivalence classes as ``host, class_id, n_pages, tokens``.

    The token count per host is bounded by ``1 / min_share`` times its mean token count per page.
    """
    host_page_counts = materialize(
        outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    token_stats = (
        outlines.select("host", "page", "page_prose", F.inline("tokens"))
        .groupBy("host", "token", "is_markup")
        .agg(
            F.bit_xor(F.xxhash64("page", "occurrences")).alias("class_id"),
            F.count("*").alias("n_pages"),
            F.avg("prose").alias("mean_prose"),
            F.avg("page_prose").alias("page_prose"),
        )
    )
    frequent_tokens = token_stats.filter(F.col("n_pages") >= rules.min_pages).join(
        host_page_counts, "host"
    )
    classes = (
        frequent_tokens.filter(
            F.col("n_pages") >= rules.min_share * F.col("host_pages")
        )
        .groupBy("host", "class_id", "n_pages")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(token, is_markup, mean_prose))) AS tokens"
            ),
            F.expr(
                "nvl(try_divide(sum(if(is_markup, 0, mean_prose)), max(page_prose)), 0) AS text_share"
            ),
        )
        .filter("exists(tokens, token -> token.is_markup)")
    )
    is_static_text = (F.col("n_pages") >= rules.min_text_pages) & (
        F.col("text_share") <= rules.max_text_share
    )
    tokens = F.filter("tokens", lambda token: token["is_markup"] | is_static_text)
    return materialize(
        classes.select("host", "class_id", "n_pages", tokens.alias("tokens"))
    )


def group_templates_by_host(classes: DataFrame) -> DataFrame:
    """Return one row per ``host`` with its ``template``, materialized so Spark can size it for a broadcast join."""
    tokens = classes.select("host", "class_id", F.inline("tokens"))
    template = F.collect_list(F.struct("token", "class_id", "mean_prose")).alias(
        "template"
    )
    return materialize(tokens.groupBy("host").agg(template))


def number_lists(lists: pa.ListArray) -> list[list]:
    """Convert an Arrow array of numeric lists to Python lists. Null entries become empty lists."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def deduce_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Infer each host's template from pages with ``url`` and ``html`` columns.

    Returns one row per valid equivalence class: ``host, class_id, parent_id, n_pages, tokens``.
    ``parent_id`` is the enclosing class. ``tokens`` lists the class's markup tokens, each with the
    mean prose length inside it (``mean_prose``), and its static text tokens.

    Identical pages are deduplicated, pages without a host are grouped as one host, and null pages
    are treated as empty. No page text is shuffled.
    """
    source = whole_text("html")
    outline = apply_arrow_batched(
        lambda sources: list(map(_build_outline, sources.to_pylist())),
        _OUTLINE_TYPE,
        source,
    )
    keyed_pages = pages.select(
        extract_host(whole_text("url")).alias("host"),
        F.xxhash64(source).alias("page"),
        "html",
    )
    outlines = materialize(
        with_struct_fields(keyed_pages, outline).drop("html").distinct()
    )
    classes = _frequent_classes(outlines, rules)

    def find_batch_placements(*columns: pa.ListArray) -> list:
        return list(map(_find_placements, *map(number_lists, columns)))

    placements = apply_arrow_batched(
        find_batch_placements,
        _PLACEMENTS_TYPE,
        F.col("sequence"),
        F.col("template.token"),
        F.col("template.class_id"),
    )
    placement_counts = (
        outlines.join(group_templates_by_host(classes), "host")
        .select("host", F.inline(placements))
        .groupBy("host", "class_id", "parent_id", "ordering")
        .count()
    )
    is_valid = (F.col("count") >= rules.min_agreement * F.col("n_pages")) & (
        2 * F.col("count") > F.col("n_pages")
    )
    valid_classes = classes.join(placement_counts, ["host", "class_id"]).filter(
        is_valid
    )
    return valid_classes.select("host", "class_id", "parent_id", "n_pages", "tokens")
