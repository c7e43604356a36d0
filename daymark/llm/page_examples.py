"""Synthetic labelled pages for bootstrapping the extraction model until real labelled data is available.

Pages are random layouts with placeholder text. They use semantic tags, descriptive class names, or only generic
containers or table cells, so the model has to learn from structure as well as from names.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daymark.llm.batches import Batches
from daymark.llm.dom import CUES, LABEL_ATTRIBUTE

_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class _SyntheticPage(random.Random):
    """Seeded generator for a random HTML page."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._naming = self.choice(
            ["tags", "tags", "classes", "classes", "none", "mixed", "mixed", "cells"]
        )
        self._paragraph_form = self.choice(
            [*["<p>{}</p>"] * 4, "<div>{}</div>", "<div><p>{}</p></div>", "{}<br>"]
        )

    def _chance(self, probability: float) -> bool:
        return self.random() < probability

    def _some(self, *options: tuple[float, str]) -> str:
        return "".join(
            fragment for probability, fragment in options if self._chance(probability)
        )

    def _words(self, median_words: float) -> str:
        return (
            " ".join(["filler"] * round(self.lognormvariate(0, 0.8) * median_words))
            + " "
            + "x" * self.randint(1, 6)
        )

    def _box(
        self,
        section: str,
        inner: str,
        is_main: bool | None = False,
        always_named: bool = False,
    ) -> str:
        naming = (
            self.choice(["tags", "classes", "none"])
            if self._naming == "mixed"
            else self._naming
        )
        tag = self.choice(["div", "div", "div", "section"])
        css_class = f"c{self.randrange(99)}"
        if is_main and naming != "cells" and self._chance(0.2):
            naming = "none"
        if naming == "tags" and section in _TAGS:
            tag = _TAGS[section]
        elif naming == "cells" and not always_named:
            tag = "td"
        elif naming != "none" or always_named:
            css_class = self.choice(
                ["", "", "site-", "post-" * always_named]
            ) + self.choice(CUES[section].split())
        label = "" if is_main is None else f' {LABEL_ATTRIBUTE}="{is_main:d}"'
        inner = f"<table><tr>{inner}</table>" if inner.startswith("<td") else inner
        return f'<{tag} class="{css_class}"{label}>{inner}</{tag}>'

    def _wrapped(self, inner: str, probability: float, css_class: str = "wrap") -> str:
        return (
            f'<div class="{css_class}">{inner}</div>'
            if self._chance(probability)
            else inner
        )

    def _link(self, median_words: float = 1) -> str:
        return f'<a href="/">{self._words(median_words)}</a>'

    def _links(self, median_words: float) -> str:
        links = [self._link(median_words) for _ in range(self.randint(1, 7))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _blurb(self, median_words: float) -> str:
        text = self._words(median_words) + self._some((0.3, self._link()))
        return (
            text
            if self._chance(0.5)
            else f"<p>{text}</p>"
            + self._some((0.25, f"<p>{self._words(median_words)}</p>"))
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(3)}</h3>"

    def _form(self) -> str:
        fields = self._some(
            (0.4, self._heading()),
            (0.6, self._blurb(12)),
            (0.7, f"<label>{self._words(2)}</label>"),
        )
        return (
            f'<form {LABEL_ATTRIBUTE}="0">{fields}<input><button>Send</button></form>'
        )

    def _comments(self, always_named: bool = False) -> str:
        name = self._words(1)
        author = self.choice(
            [f"<div>{self._link()}</div>", f"<b>{name}</b>", f"<h4>{name}</h4>", "", ""]
        )
        tag = self.choice(
            ["div", "div", "li", "article" if self._naming == "tags" else "div"]
        )
        template = (
            f"<{tag}>{author}{{}}</{tag}>" if author or self._chance(0.4) else "<p>{}"
        )
        entries = "".join(
            template.format(self._blurb(40))
            for _ in range(self.choice([1, 2, 3, 4, 12]))
        )
        inner = self._some((0.7, self._heading()), (1, entries), (0.3, self._form()))
        # Without a descriptive class name or author bylines, comments are indistinguishable from an article.
        return self._box(
            "comments",
            inner,
            always_named=always_named or not author.startswith(("<div", "<h4")),
        )

    def _paragraph(self, median_words: float) -> str:
        text = self._words(median_words) + self._some(
            (0.25, self._link(3) + self._words(5))
        )
        return self._paragraph_form.format(text)

    def _insert(self) -> str:
        items = [
            self._words(self.choice([1, 8])) + self._some((0.15, self._link()))
            for _ in range(self.randint(2, 5))
        ]
        return self.choice(
            [
                self._heading(),
                self._heading(),
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<table>{''.join(f'<tr><td>{item}<td>{self._words(1)}' for item in items)}</table>",
                f"<blockquote>{self._blurb(20)}</blockquote>",
                f"<figure><img><figcaption>{self._words(6)}</figcaption></figure>",
                self._wrapped(f"<pre>{self._words(12)}</pre>", 0.4),
                f"<p>{self._link(5)}</p>",
                self._words(20),
                self._box(
                    self.choice(["advert", "advert", "notice", "sidebar"]),
                    self._blurb(15),
                    always_named=True,
                ),
                self._box(
                    self.choice(["advert", "sidebar", "menu"]),
                    self._links(3),
                    always_named=True,
                ),
                self._form(),
            ]
        )

    def _article(self) -> str:
        median_words = self.choice([2, 15, 30, 30, 60, 60])
        count = self.choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 9, 30])
        blocks = [
            self._paragraph(median_words) + self._some((0.25, self._insert()))
            for _ in range(count)
        ]
        if self._chance(0.15):
            blocks = [
                f"<section>{self._heading()}{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, count, 3)
            ]
        body = (
            self._words(median_words * count) if self._chance(0.05) else "".join(blocks)
        )
        title = "<h{0}>{1}</h{0}>".format(self.choice([1, 1, 1, 2]), self._words(6))
        title = self._wrapped(title, 0.2, self.choice(["header", "entry-header", "c1"]))
        inner = self._some(
            (0.8, title),
            (
                1,
                self._wrapped(
                    body,
                    0.3,
                    "c2" if self._naming in ("none", "cells") else "entry-content",
                ),
            ),
            (0.12, self._box("footer", self._blurb(8), always_named=True)),
            (0.12, self._comments(always_named=True)),
        )
        return self._box("article", inner, is_main=True)

    def page(self) -> str:
        menu = self._box("menu", self._links(1))
        brand = self.choice(["h1", "h1", "div", "div", "p"])
        brand = f"<{brand}>{self.choice([self._link(), self._words(2)])}</{brand}>"
        header = self._box(
            "header", self._some((1, brand), (0.3, self._blurb(6)), (0.5, menu))
        )
        widgets = self._some(
            (0.7, self._heading()), (0.4, self._blurb(25)), (0.8, self._links(5))
        )
        sidebar = self._box("sidebar", widgets)
        comments = self._comments()
        footer = self._box(
            "footer",
            self._some(
                (0.3, self._links(1)), (1, self._blurb(12)), (0.2, self._links(1))
            ),
        )
        advert, notice = (
            self._box(section, self._blurb(self.choice([8, 25])))
            for section in ("advert", "notice")
        )
        article = (
            ""
            if self._naming in ("tags", "classes") and self._chance(0.05)
            else self._article()
        )
        column = self._some(
            (0.15, menu), (0.3, advert), (1, article), (0.15, advert), (0.4, comments)
        )
        column = self._box("article", column, None) if self._chance(0.3) else column
        main_row = self._some(
            (0.2, sidebar), (1, column), (0.4, sidebar), (0.2, self._form())
        )
        main_row = self._wrapped(
            main_row, 0.4, self.choice(["row", "row", "main", "with-sidebar"])
        )
        rows = [
            (0.2, notice),
            (0.6, header),
            (0.6, menu),
            (1, main_row),
            (0.9, footer),
            (0.2, notice),
        ]
        if self._naming == "cells":
            return f"<table>{self._some(*((probability, f'<tr>{row}</tr>') for probability, row in rows))}</table>"
        body = self._some(*rows)
        return f"<html><body>{self._wrapped(body, 0.3, self.choice(['page', 'page', 'form', 'has-nav']))}</body></html>"


def _generate_page_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"html": [_SyntheticPage(seed).page() for seed in batch["id"].to_pylist()]}
        )


def generate_training_pages(
    spark: SparkSession, count: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``count`` labelled pages with a single ``html`` column."""
    return spark.range(seed * count, (seed + 1) * count).mapInArrow(
        _generate_page_batches, "html string"
    )
