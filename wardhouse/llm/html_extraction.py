"""Extract the main text of web pages from the main content slot of their host's template."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    apply_arrow_batched,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from wardhouse.llm.html_blocks import CONTAINER_TAGS, ROOT, Block, Page, Role
from wardhouse.llm.html_templates import (
    deduce_templates,
    extract_host,
    number_lists,
    group_templates_by_host,
)

# Minimum share of its parent's prose that a child slot needs to be selected. The lower threshold
# applies if the child contains the headline or an element marked as content (article or main).
DOMINANT_SHARE = 0.6
MARKED_SHARE = 0.2


class _FilledTemplate:
    """A page matched against its host's template, which maps markup and static text tokens to mean prose length."""

    def __init__(self, page: Page, template: dict[int, float]):
        boilerplate = page.furniture()
        self._roles, self._template = page.roles, template
        self._blocks = [block for block in page.blocks if block.role not in boilerplate]
        self._varying = page.prose_under(
            block for block in self._blocks if block.token not in template
        )
        self._fixed = page.prose_under(
            block for block in self._blocks if block.token in template
        )
        self._marked = page.holders("article", "main", outside=boilerplate)
        self._headed = page.holders("h1", outside=boilerplate)
        self._paragraph_holders = {
            role.parent
            for role in page.roles.values()
            if role.tag == "p" and self._varying[role.token]
        }
        self._has_loose_headline = any(
            role.tag == "h1" and role.parent == ROOT and self._varying[role.token]
            for role in page.roles.values()
        )
        self._inner_slots, self._loose_prose = defaultdict(list), dict(self._varying)
        for role in page.roles.values():
            if role.tag in CONTAINER_TAGS and role.token not in boilerplate:
                self._inner_slots[role.parent].append(role.token)
                self._loose_prose[role.parent] -= self._varying[role.token]

    def _tag(self, token: int) -> str:
        return "body" if token == ROOT else self._roles[token].tag

    def _share(self, child: int, parent: int) -> float:
        """Return the fraction of the parent slot's non-template prose that is in the child slot.

        If both slots are in the template, use the mean over the host's pages, so that a short
        article still outranks a long teaser. Otherwise use this page's prose lengths.
        """
        if child in self._template and parent in self._template:
            child_prose, parent_prose = (
                self._template[token] - self._fixed[token] for token in (child, parent)
            )
        else:
            child_prose = self._varying[child]
            parent_prose = self._varying[parent]
        return child_prose / parent_prose if parent_prose > 0 else 0

    def _claim(self, child: int, parent: int) -> int:
        """Score a child slot as a candidate for containing the whole article. Zero rules it out."""
        share = self._share(child, parent)
        has_headline = child in self._headed
        if child in self._marked and (
            has_headline or share >= MARKED_SHARE or not self._varying[parent]
        ):
            return 3 + has_headline
        if has_headline and (share >= MARKED_SHARE or child in self._paragraph_holders):
            return 2
        if self._loose_prose[parent] and (parent != ROOT or self._has_loose_headline):
            return 0
        # An unnamed layout element that is not in the template may be just one long paragraph among several.
        is_slot = child in self._template or not self._roles[child].position
        return int(share >= (DOMINANT_SHARE if is_slot else 1))

    def _main_slot(self) -> int:
        """Return the innermost container that holds the whole article."""
        slot = ROOT
        while self._inner_slots[slot] and self._tag(slot) != "article":
            candidates = (
                (self._claim(child, slot), self._share(child, slot), child)
                for child in self._inner_slots[slot]
            )
            score, _, best_child = max(candidates)
            if not score:
                break
            slot = best_child
        return slot

    def _belongs(self, role: Role, slot: int) -> bool:
        """Return whether an element within the main slot is part of the article.

        A container with static template text is a separate slot, such as a comments section. A
        link-only list or container is treated as a menu, unless the main slot is an ``article`` element.
        """
        if (
            role.tag in CONTAINER_TAGS
            and self._fixed[role.token]
            and role.parent in self._paragraph_holders
        ):
            return role.token in self._headed
        is_link_only = not self._varying[role.token] and role.tag in (
            "div",
            "ul",
            "ol",
            "table",
        )
        return (
            not is_link_only
            or self._tag(slot) == "article"
            or role.token in self._headed
        )

    def main_text(self) -> str:
        """Return the main slot's text without static template text, plus the headline if it is outside the slot."""
        slot = self._main_slot()
        content_roles = {slot}
        for role in self._roles.values():
            if role.parent in content_roles and self._belongs(role, slot):
                content_roles.add(role.token)
        lacks_headline = slot not in self._headed and self._tag(slot) != "article"

        def should_include(block: Block) -> bool:
            is_headline = self._tag(block.role) == "h1"
            if block.role in content_roles:
                return block.token not in self._template or is_headline and slot != ROOT
            return (
                is_headline
                and lacks_headline
                and block.prose > 0
                and block.token not in self._template
            )

        return " ".join(block.text for block in self._blocks if should_include(block))


def _extract_page_text(
    source: str, tokens: list[int], mean_prose: list[float]
) -> tuple[str, int]:
    text = _FilledTemplate(Page(source), dict(zip(tokens, mean_prose))).main_text()
    return text, len(text)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` and its length ``n_chars`` to pages with ``url`` and ``html`` columns.

    ``templates`` is the output of ``deduce_templates``, which runs on ``pages`` by default. The text
    consists of the main slot's blocks in document order, excluding static template text and elements
    marked as boilerplate, such as menus, adverts, forms and reader comments. Character references
    are decoded, and whitespace within and between blocks is collapsed to a single space.

    If a host has no template, extraction falls back to the page's own structure. Null or empty pages
    yield empty text, and duplicate rows are each processed. Pages are shuffled only if the templates
    are too large to broadcast, in which case Spark splits a skewed host across several tasks.
    """
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    templates_by_host = group_templates_by_host(
        deduce_templates(pages) if templates is None else templates
    ).toDF(host_col, template_col)

    def extract_batch(sources: pa.Array, *columns: pa.ListArray) -> list:
        return list(
            map(_extract_page_text, sources.to_pylist(), *map(number_lists, columns))
        )

    input_columns = (
        whole_text("html"),
        F.col(f"{template_col}.token"),
        F.col(f"{template_col}.mean_prose"),
    )
    extracted = apply_arrow_batched(
        extract_batch,
        pa.struct({"text": pa.string(), "n_chars": pa.int64()}),
        *input_columns,
    )
    joined = pages.withColumn(host_col, extract_host(whole_text("url"))).join(
        templates_by_host, host_col, "left"
    )
    return with_struct_fields(joined, extracted).drop(host_col, template_col)
