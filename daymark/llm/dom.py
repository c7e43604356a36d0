"""Lenient HTML parsing into flattened DOM trees.

Nodes are block elements and text runs, indexed in document order, so each subtree is a contiguous index range.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from daymark.llm.batches import offsets

# In labelled pages, this attribute marks the text inside an element as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main"

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_CHAR_REF = re.compile(r"&#0*+(\d{8})\d*|&#0{8,}(\d+)")

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
_NO_NODE_TAGS = frozenset(
    "area base body br col embed head hr html link meta param track".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe input noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any other block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags grouped by their structural role.
_NODE_KINDS = (
    "#text",
    "h1",
    "h2 h3 h4 h5 h6",
    "p pre blockquote",
    "ul ol dl table tbody thead tr figure",
    "li dd dt td th figcaption caption",
    "button input select label",
    "article main",
)
TEXT, TITLE, HEADING, PARAGRAPH, COLLECTION, ITEM, CONTROL, ARTICLE, OTHER = range(
    len(_NODE_KINDS) + 1
)
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(_NODE_KINDS) for tag in tags.split()
}

# Keywords in tag names, classes, ids and roles, grouped by the page section they suggest.
CUES = {
    "article": "article main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar logo brand",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending share social tags",
    "comments": "comment comments reply replies responses discussion feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "notice": "notice cookie cookies consent gdpr alert modal popup overlay dialog disclaimer notification paywall",
    "form": "form newsletter subscribe signup login search",
}
CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}


def _parse_element(tag: str, attributes: str) -> tuple[int, bool, bool, bool | None]:
    """Parse a start tag into (cue bitmask, is hidden, is self-closing, optional label)."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if _TAG_TO_KIND.get(tag) in (TITLE, HEADING):
        # Heading ids are slugs of the heading text (e.g. "side-effects") and would produce false cues.
        values.pop("id", None)
    cue_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = [tag, *re.findall("[A-Z]?[a-z]+|[A-Z]+", cue_text)]
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or re.search(
            r"(?i)display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")
        )
        is not None
    )
    label = values[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in values else None
    is_self_closing = tag in ("input", "img") or attributes.endswith("/")
    return (
        sum({CUE_BITS.get(word.lower(), 0) for word in words}),
        is_hidden,
        is_self_closing,
        label,
    )


def _unescape(text: str) -> str:
    # Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return html.unescape(_LONG_CHAR_REF.sub(r"&#\1\2", text) if "&#" in text else text)


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool
    is_main: bool


class _PageParser:
    """Parses pages into node rows of (parent, depth, kind, cues, character count, link character count, is main)."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, ...]] = []
        self.texts: dict[int, str] = {}
        self.ends: dict[int, int] = {}
        self._described: dict[tuple[str, str], tuple] = {}
        self._stack, self._open_tags = [], Counter()
        self._run = []
        self._linked = 0
        self._link_depth = 0

    def read(self, page: str) -> None:
        self._stack = [_OpenElement("", len(self.nodes), False, False)]
        self.nodes.append((len(self.nodes), 0, OTHER, 0, 0, 0, 0))
        parts = [*_MARKUP.split(page), None, None, None, None]
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        while self._stack:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._run.append(_unescape(text) if "&" in text else text)
            self._linked += len(text) if self._link_depth else 0

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent = self._stack[-1]
            link_chars = min(self._linked, len(text))
            self.texts[len(self.nodes)] = text
            self.nodes.append(
                (
                    parent.node,
                    len(self._stack),
                    TEXT,
                    0,
                    len(text),
                    link_chars,
                    parent.is_main,
                )
            )
        self._run, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _NO_NODE_TAGS:
            self._add_text(" ")
            return
        if tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        if (tag, attributes) not in self._described:
            self._described[tag, attributes] = _parse_element(tag, attributes)
        cues, is_hidden, is_self_closing, label = self._described[tag, attributes]
        if tag in _INLINE_TAGS and not (
            is_hidden or cues & CUE_BITS["advert"] or self._open_tags[tag]
        ):
            return
        tags_to_close = (
            ()
            if tag in _INLINE_TAGS or tag in _HIDDEN_TAGS
            else _IMPLIED_END_TAGS.get(tag, ("p",))
        )
        while self._stack[-1].tag in tags_to_close:
            self._close()
        parent = self._stack[-1]
        is_hidden |= parent.is_hidden
        if self._run and not is_hidden:
            self._end_run()
        self.nodes.append(
            (parent.node, len(self._stack), _TAG_TO_KIND.get(tag, OTHER), cues, 0, 0, 0)
        )
        if not is_self_closing:
            self._stack.append(
                _OpenElement(
                    tag,
                    len(self.nodes) - 1,
                    is_hidden,
                    parent.is_main if label is None else label,
                )
            )
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._add_text(" ")

    def _close(self) -> str:
        if self._run and not self._stack[-1].is_hidden:
            self._end_run()
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        self.ends[element.node] = len(self.nodes)
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        return element.tag


class DomTrees:
    """DOM nodes for a batch of pages, as arrays. Each page's root is its own parent; a null page has only a root."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        parser = _PageParser()
        for page in pages:
            parser.read((page or "").removeprefix("\ufeff"))
        columns = np.array(parser.nodes, np.int64).T.copy()
        (
            self.parent,
            self.depth,
            self.kind,
            self.cues,
            self.chars,
            self.link_chars,
            self._is_main,
        ) = columns
        self.number, self.roots = np.arange(len(self.parent)), np.flatnonzero(
            self.depth == 0
        )
        self.end = self.number + 1
        self._texts = parser.texts
        self.end[list(parser.ends)] = list(parser.ends.values())

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors (including itself) where ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def over_page(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by page and repeat the result for every node in the page."""
        return reducer.reduceat(values, self.roots)[np.cumsum(self.depth == 0) - 1]

    def over_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the children of each node's parent."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))[
            self.parent
        ]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor (including itself) where ``mask`` is true, defaulting to its root."""
        ancestors = np.where(mask, self.number, self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text labelled as main text."""
        return self.below(self._is_main) > 0

    def has_text(self) -> np.ndarray:
        """Return whether each node's subtree contains any text."""
        return self.below(self.chars) > 0

    def decode(self, log_odds: np.ndarray) -> list[str]:
        """Return the text of each page's highest-scoring node selection, where selecting a node requires its parent.

        A bottom-up pass scores each node as its log odds plus its children's positive scores. A top-down pass
        then selects a node if its score is positive and its parent is selected.
        """
        scores = np.where(self.has_text(), log_odds, 0).tolist()
        parents = self.parent.tolist()
        for node in np.flatnonzero(self.depth)[::-1].tolist():
            if scores[node] > 0:
                scores[parents[node]] += scores[node]
        is_selected = self.depth[self.nearest(np.array(scores) <= 0)] == 0
        text_nodes = np.flatnonzero(is_selected & (self.kind == TEXT))
        nodes_by_page = np.split(
            text_nodes, np.searchsorted(text_nodes, self.roots[1:])
        )
        return [
            " ".join(self._texts[text_node] for text_node in page_nodes.tolist())
            for page_nodes in nodes_by_page
        ]
