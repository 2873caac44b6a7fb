"""Parse possibly malformed HTML into a token sequence of block elements and their text blocks.

An element's token identifies its role: a hash of its path of tags and class names. The same tag at
two different paths gets two tokens, while the items of a list share one. Unnamed layout elements
are distinguished by position instead. A text block's token is a hash of its role and its text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# Tag groups: block containers, all block-level elements, layout elements, and elements with no content of their own.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table tbody td tfoot "
    "thead tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary th "
    "ul".split()
)
_LAYOUT_TAGS = frozenset(("div", "table", "td", "tr"))
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements implicitly closed by a start tag, innermost first. Every block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !--.*? (?:-->|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_FLAG = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")
_LABEL_ATTRIBUTE_HINT = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class Role(NamedTuple):
    """The elements that share a DOM path. ``labelled`` is true if their markup marks them as boilerplate.

    ``position`` is an unnamed layout element's 1-based index among such siblings, and zero for other elements.
    """

    token: int
    parent: int
    tag: str
    labelled: bool
    position: int


class Block(NamedTuple):
    """Text between two block element boundaries. ``prose`` is its prose length: the number of non-link characters."""

    token: int
    role: int
    text: str
    prose: int


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name (its first class or its id, without digits) and whether it is boilerplate."""
    if not _LABEL_ATTRIBUTE_HINT.search(attributes):
        return "", tag in _BOILERPLATE_TAGS
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = _LAYOUT_FLAG.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    ).strip()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _LABEL_WORD.findall(labels))
    )
    return "".join(_LABEL_WORD.findall(labels.partition(" ")[0])), bool(
        is_hidden or has_boilerplate_word or tag in _BOILERPLATE_TAGS
    )


@lru_cache(maxsize=4096)
def _build_role(
    parent: int, tag: str, attributes: str, boxes_before: int | None
) -> Role:
    name, is_boilerplate = _classify_element(tag, attributes)
    position = 0 if name or boxes_before is None else boxes_before + 1
    token = (
        xxh3_64_intdigest(f"<{tag} {name} {is_boilerplate} {position}".encode(), parent)
        >> 1
    )
    return Role(token, parent, tag, is_boilerplate, position)


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
    )


class Page:
    """A parsed HTML page with scripts, styles and comments removed.

    ``sequence`` lists its tokens in document order; an element's end is the bitwise complement of its token.
    ``roles`` lists parents before their children, and ``blocks`` is in document order.
    """

    def __init__(self, source: str):
        self.sequence: list[int] = [ROOT]
        self.roles: dict[int, Role] = {}
        self.blocks: list[Block] = []
        self._open = [Role(ROOT, ROOT, "body", False, 0)]
        self._boxes_seen = [0]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        # Inline state never outlives the block element in which it started.
        self._link_depth = self._muted_depth = self._muted_nesting = 0
        self._muted_tag = None

        leading_text, *parts = _MARKUP.split(source)
        self._text(leading_text)
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while self._open:
            self._close()

    def _text(self, text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(_unescape_html(text))
            if self._link_depth:
                self._link_chars += len(text) + 1

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            role_token = self._open[-1].token
            token = xxh3_64_intdigest(text.encode(), role_token) >> 1
            self.blocks.append(
                Block(token, role_token, text, max(len(text) - self._link_chars, 0))
            )
            self.sequence.append(token)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].tag == implied_end_tag:
                    self._close()
            role = _build_role(
                self._open[-1].token,
                tag,
                attributes,
                self._boxes_seen[-1] if tag in _LAYOUT_TAGS else None,
            )
            self._boxes_seen[-1] += bool(role.position)
            self._boxes_seen.append(0)
            self.roles[role.token] = role
            self.sequence.append(role.token)
            self._open.append(role)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif self._muted_depth:
            self._muted_nesting += tag == self._muted_tag
        elif (
            tag not in _IGNORED_TAGS
            and _classify_element(tag, attributes)[1]
            and not attributes.endswith("/")
        ):
            self._muted_depth, self._muted_tag, self._muted_nesting = (
                len(self._open),
                tag,
                1,
            )
        elif tag == "a":
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_nesting -= 1
            if not self._muted_nesting:
                self._muted_depth = 0
        elif tag == "a":
            self._link_depth = 0

    def _close(self) -> str:
        self._flush()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        if self._muted_depth == len(self._open):
            self._muted_depth = 0
        role = self._open.pop()
        self._boxes_seen.pop()
        self._open_tags[role.tag] -= 1
        self.sequence.append(~role.token)
        return role.tag

    def prose_under(self, blocks: Iterable[Block]) -> dict[int, int]:
        """Return the total prose length of ``blocks`` in the subtree of the root and of each role."""
        totals = dict.fromkeys((ROOT, *self.roles), 0)
        for block in blocks:
            totals[block.role] += block.prose
        for role in reversed(self.roles.values()):
            totals[role.parent] += totals[role.token]
        return totals

    def holders(self, *tags: str, outside: Iterable[int] = ()) -> set[int]:
        """Return the roles matching one of ``tags`` and their ancestors, ignoring matches listed in ``outside``."""
        tokens = set()
        for role in reversed(self.roles.values()):
            if role.token in tokens or role.tag in tags and role.token not in outside:
                tokens.update((role.token, role.parent))
        return tokens

    def furniture(self) -> set[int]:
        """Return the roles labelled as boilerplate and their descendants.

        The label is ignored on an element that contains ``main``, and on one that contains the
        headline and either is inside an article or has most of the page's prose.
        """
        with_main = self.holders("main")
        with_headline = self.holders("h1")
        prose_lengths = self.prose_under(self.blocks)
        boilerplate, in_article = set(), set()
        for token, parent, tag, has_boilerplate_label, _ in self.roles.values():
            if tag == "article" or parent in in_article:
                in_article.add(token)
            is_content = token in with_headline and (
                token in in_article or 2 * prose_lengths[token] > prose_lengths[ROOT]
            )
            if (
                parent in boilerplate
                or has_boilerplate_label
                and not is_content
                and token not in with_main
            ):
                boilerplate.add(token)
        return boilerplate
