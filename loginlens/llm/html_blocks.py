"""Parse HTML into text blocks and compute shallow features for each block."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "in_furniture",
    "in_content",
    "page_marks_content",
    "link_density",
    "is_heading",
    "is_paragraph",
    "words",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "next_in_content",
)

# HTML tag categories.
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_CLOSED_BY_SIBLING = set("dd dt li td th tr".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())

# Keywords commonly used in class, id and role attributes to identify page sections.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
_MAIN_NAMES = set("content main".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_CONTEXT_ATTRIBUTES = {*_NAMING_ATTRIBUTES, "hidden", "style"}
# Modifiers such as "has-sidebar" or "tag-ads" do not identify the element's own role.
_QUALIFIERS = re.compile(r"(?:\b(?:has|with|no|tag|category)[-_])\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_UNMARKED, _MAIN, _ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Context inherited from enclosing elements. ``furniture`` holds their boilerplate markers."""

    block_tag: str = "body"
    is_hidden: bool = False
    is_link: bool = False
    furniture: frozenset[str] = frozenset()
    content_level: int = _UNMARKED


class Block(NamedTuple):
    """A span of text uninterrupted by block-level elements."""

    text: str
    words: int
    link_density: float
    place: ElementContext


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Compute :data:`FEATURES` for each block of a single page."""
    base_features = [
        (word_count, density, bool(context.furniture), context.content_level)
        + (context.block_tag in _HEADINGS, context.block_tag == "p")
        for _, word_count, density, context in blocks
    ]
    # Pad both ends with an empty block so that every block has two neighbours.
    padded = np.array([(0,) * 6, *base_features, (0,) * 6], float)
    word_counts, density, in_boilerplate, level, is_heading, is_paragraph = padded.T

    # If articles hold little of the marked text, treat them as teasers and use the main section.
    prose_words = word_counts * (1 - density) * (1 - in_boilerplate)
    has_article = (
        4 * prose_words[level == _ARTICLE].sum() > prose_words[level >= _MAIN].sum()
    )
    in_content = (level >= (_ARTICLE if has_article else _MAIN)) & (in_boilerplate == 0)
    marks_content = np.full(len(padded), in_content.any())
    current = (
        in_boilerplate,
        in_content,
        marks_content,
        density,
        is_heading,
        is_paragraph,
        word_counts,
    )
    return np.column_stack(
        [column[1:-1] for column in current]
        + [column[:-2] for column in (word_counts, density)]
        + [column[2:] for column in (word_counts, density, in_content)]
    )


class _BlockParser(HTMLParser):
    """Streaming parser that tracks only the open-element stack and handles omitted end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [("", ElementContext())]
        self._open = Counter()
        self._places: dict[tuple, ElementContext] = {}
        self._parts: list[str] = []
        self._link_words = 0
        self._block_place: ElementContext | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if (
            tag == "a"
            or tag in _CLOSED_BY_SIBLING
            and self._stack[-1][1].block_tag == tag
        ):
            self._close(tag)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            context_attrs = tuple(
                attr for attr in attrs if attr[0] in _CONTEXT_ATTRIBUTES
            )
            is_link = tag == "a" and any(name == "href" for name, _ in attrs)
            cache_key = self._stack[-1][1], tag, is_link, context_attrs
            if cache_key not in self._places:
                self._places[cache_key] = _derive_child_context(*cache_key)
            self._stack.append((tag, self._places[cache_key]))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._stack[-1][1]
        if context.is_hidden:
            return
        if data.strip():
            if self._block_place and self._block_place.furniture != context.furniture:
                self._end_block()
            self._block_place = self._block_place or context
            self._link_words += len(data.split()) if context.is_link else 0
        self._parts.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        if n_open := self._open.get(tag):
            while self._open[tag] == n_open:
                self._open[self._stack.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self._block_place:
            words = "".join(self._parts).split()
            density = min(self._link_words / len(words), 1.0)
            self.blocks.append(
                Block(" ".join(words), len(words), density, self._block_place)
            )
        self._parts, self._link_words, self._block_place = [], 0, None


def _derive_child_context(
    parent: ElementContext, tag: str, is_link: bool, context_attrs: tuple
) -> ElementContext:
    """Derive an element's context from its parent's context, its tag and ``context_attrs``."""
    attributes = dict(context_attrs)
    names = {tag} & (_BOILERPLATE_TAGS | _ARTICLE_NAMES | _MAIN_NAMES)
    if attributes and tag not in ("html", "body") and parent.block_tag != "pre":
        attribute_text = " ".join(
            attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
        )
        names.update(
            map(str.lower, _NAME_WORD.findall(_QUALIFIERS.sub("", attribute_text)))
        )
    level = (
        _ARTICLE
        if names & _ARTICLE_NAMES
        else _MAIN if names & _MAIN_NAMES else _UNMARKED
    )

    boilerplate_markers = (
        parent.furniture | (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    )
    if tag == "main":
        boilerplate_markers = frozenset()
    elif level and tag != "form":
        # Some sites wrap the whole page in a form.
        boilerplate_markers -= {"form"}
    if tag == "h1" and parent.content_level == _ARTICLE:
        # The headline is article content, even when nested in the article's own header.
        boilerplate_markers -= {"header"}

    is_invisible = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style") or ""
    )
    return ElementContext(
        tag if tag in _BLOCK_TAGS else parent.block_tag,
        parent.is_hidden or tag in _NON_TEXT_TAGS or bool(is_invisible),
        parent.is_link or is_link,
        boilerplate_markers,
        max(parent.content_level, level),
    )
