"""DOM node features for the content extraction model. They use neither the words in the text nor training labels."""

from collections.abc import Iterator

import numpy as np

from daymark.llm.batches import offsets
from daymark.llm.dom import (
    ARTICLE,
    CONTROL,
    CUE_BITS,
    CUES,
    HEADING,
    ITEM,
    OTHER,
    PARAGRAPH,
    TEXT,
    TITLE,
    DomTrees,
)

_DOMINANT_TEXT_RATIO = 0.6


def node_features(trees: DomTrees) -> np.ndarray:
    """Return a feature matrix of shape ``(num_features, num_nodes)``."""
    nodes = _NodeFeatureBuilder(trees)
    return np.array(
        [
            *nodes.density(),
            *nodes.place(),
            *nodes.siblings(),
            *nodes.anchors(),
            *nodes.names(),
        ],
        np.float32,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _NodeFeatureBuilder:
    """Builds feature groups from subtree aggregates. Text nodes inherit element features from their parent."""

    def __init__(self, trees: DomTrees) -> None:
        self.trees = trees
        self.root = trees.nearest(trees.depth == 0)
        self.element = np.where(trees.kind == TEXT, trees.parent, trees.number)
        self.chars = trees.below(trees.chars)
        non_link = trees.below(trees.chars - trees.link_chars)
        self.link_share, self.page_share = _safe_ratio(
            self.chars - non_link, self.chars
        ), _safe_ratio(non_link, non_link[self.root])
        self.has_title = trees.below(trees.kind == TITLE) > 0
        self.controls = trees.below(trees.kind == CONTROL)
        self.sibling_count = trees.over_siblings(self.chars > 0)
        self.is_article = trees.cues == CUE_BITS["article"]

        # "Free" text is the page's non-link text with the fewest boilerplate ancestors, ignoring title/article wrappers.
        is_wrapper = (trees.below(self.is_article) > 0) | self.has_title & (
            trees.cues & CUE_BITS["header"] == 0
        )
        is_boilerplate = (trees.cues > CUE_BITS["article"]) & ~is_wrapper
        nesting = np.where(
            trees.chars > trees.link_chars, trees.above(is_boilerplate), len(is_wrapper)
        )
        self.own_free = (trees.chars - trees.link_chars) * (
            nesting == trees.over_page(np.minimum, nesting)
        )
        free = trees.below(self.own_free)
        self.free_share, self.purity = _safe_ratio(free, free[self.root]), _safe_ratio(
            free, self.chars
        )

    def density(self) -> Iterator[np.ndarray]:
        """Yield the element type and the text, link and form control statistics of the element and its parent."""
        trees = self.trees
        yield from (
            trees.kind[self.element] == kind for kind in range(TITLE, OTHER + 1)
        )
        yield from (
            trees.kind == TEXT,
            self.has_title,
            self.chars,
            self.chars / (trees.end - trees.number),
        )
        for feature in (
            self.link_share,
            self.page_share,
            self.controls,
            self.free_share,
            self.purity,
        ):
            yield from (feature[self.element], feature[trees.parent[self.element]])

    def place(self) -> Iterator[np.ndarray]:
        """Yield the node's depth, the fraction of page text before it and the number of titles after it."""
        trees = self.trees
        chars_before = offsets(trees.chars)[:-1]
        titles_before = offsets(trees.kind == TITLE)
        yield trees.depth
        yield _safe_ratio(chars_before - chars_before[self.root], self.chars[self.root])
        yield titles_before[trees.end[self.root]] - titles_before[trees.end]

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield the sibling count, the fraction that are prose and the element's length relative to their mean."""
        trees, count = self.trees, self.sibling_count
        num_prose = trees.over_siblings(
            np.isin(trees.kind, (TITLE, HEADING, PARAGRAPH))
        )
        for feature in (
            count,
            _safe_ratio(num_prose, count),
            _safe_ratio(self.chars * count, self.chars[trees.parent]),
        ):
            yield feature[self.element]

    def anchors(self) -> Iterator[np.ndarray]:
        """Yield features of the node's lowest common ancestor (LCA) with each anchor, and of its branch below it.

        Anchors are the core (most free text in its own paragraphs), title, article and dominant text container.
        """
        trees, kind = self.trees, self.trees.kind
        direct_chars = np.bincount(trees.parent, self.own_free, len(kind))
        score = np.bincount(
            trees.parent, direct_chars * (kind != ARTICLE), len(kind)
        ) + direct_chars * (kind >= ITEM)
        is_core = score == trees.over_page(np.maximum, score)
        for is_anchor in (
            is_core,
            (kind == TITLE) & (direct_chars > 0),
            self.is_article,
        ):
            has_anchor = trees.below(is_anchor) > 0
            lca = trees.nearest(has_anchor)
            branch = trees.nearest(has_anchor[trees.parent])
            yield np.where(
                has_anchor[self.root], trees.depth[self.element] - trees.depth[lca], -1
            )
            yield from (
                is_anchor[trees.nearest(is_anchor)],
                self.link_share[lca],
                self.link_share[branch],
            )
            yield from (
                self.free_share[branch],
                kind[branch] == OTHER,
                self.controls[branch],
            )
        has_anchor = self.free_share > _DOMINANT_TEXT_RATIO
        lca = trees.nearest(has_anchor)
        branch = trees.nearest(has_anchor[trees.parent])
        yield from (
            trees.below(has_anchor)[lca],
            self.link_share[lca],
            self.purity[lca],
        )
        yield from (self.free_share[branch], self.sibling_count[branch])

    def names(self) -> Iterator[np.ndarray]:
        """Yield whether a boilerplate element encloses the node and its share of page text, per cue and combined."""
        trees = self.trees
        article = self.trees.nearest(self.is_article)
        for cue_mask in (
            *(1 << bit for bit in range(1, len(CUES))),
            ~(CUE_BITS["article"] | CUE_BITS["header"]),
        ):
            ancestor = trees.nearest(trees.cues & cue_mask > 0)
            is_enclosed = trees.cues[ancestor] & cue_mask > 0
            yield is_enclosed & ~self.has_title[ancestor] & (ancestor > article)
            yield np.where(is_enclosed, self.page_share[ancestor], -1)
