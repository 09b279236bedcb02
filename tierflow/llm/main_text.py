"""Main text of web pages, found by boosted trees over the elements of the page.

Each layout element is described by its tag, the words of its class, id and role, its
depth, its siblings and the density of text, links and sentence marks below it.
Gradient-boosted trees turn that into the chance that the element belongs to the article,
given that the element around it does. The elements are then decided together: what lies
in a dropped element is dropped too, and of all choices that obey this the most likely one
is taken.

The trees learn from pages composed here, in which every element is known to be
article or not: the usual layouts and names, in random order and nesting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.dom import Page, read_page
from tierflow.sources.tables import read_table

TRAINING_PAGES = 1200
TREES, DEPTH, RATE, BINS = 100, 4, 0.3, 32

# Names and tags under which pages keep their article and everything else.
ARTICLE_NAMES = "article content main story post entry text body article-body post-content entry-content main-content page-content article-text story-body single blog-post news detail".split()
OTHER_PARTS = {
    "nav": "nav navigation menu navbar main-menu breadcrumb breadcrumbs toc pagination pager tabs topnav skip-link",
    "header": "header site-header masthead top-bar branding logo page-header topbar",
    "footer": "footer site-footer copyright colophon bottom legal page-footer imprint",
    "aside": "sidebar side-bar widget rail related related-posts recommended trending popular most-read tags author-bio secondary complementary",
    "notice": "notice cookie cookie-banner consent gdpr alert popup modal overlay warning message toast disclaimer paywall announcement",
    "ad": "ad ads advert advertisement advertising sponsored sponsor promo promotion banner adbox teaser commercial partner",
    "form": "form newsletter subscribe search login signup search-form contact-form feedback survey poll",
    "comments": "comments comment comment-list reader-comments discussion responses replies reply disqus respond comment-section thread",
    "share": "share social sharing share-buttons follow social-links",
}
NEUTRAL_NAMES = "wrapper container row col inner box grid section block item wrap clearfix left center module layout page site".split()


def training_page(rng: np.random.Generator) -> str:
    """A made-up page; elements of its article carry ``keep=1``."""

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choice(list("abcdeghilmnoprstu"), rng.integers(1, 10))) for _ in range(rng.integers(low, high))]
        return " ".join(w + str(rng.choice(["", ".", ","], p=[0.82, 0.1, 0.08])) for w in made)

    def named(names: list[str]) -> str:
        if rng.random() < 0.25:
            return ""
        extra = f" {rng.choice(NEUTRAL_NAMES)}" if rng.random() < 0.3 else ""
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}{extra}"'

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 5)}</a></li>' for i in range(n)) + "</ul>"

    def paragraphs(n: int, keep: str = "") -> str:
        return "".join(f"<p{keep}>{words(1, rng.choice([3, 20, 90])) if rng.random() < 0.85 else f'<a href=x>{words(1, 6)}</a> {words(1, 30)}'}</p>" for _ in range(n))

    def other(kind: str) -> str:
        own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}.get(kind, "div")
        plain = rng.random() < 0.5
        names = OTHER_PARTS[kind].split()
        tag = own if plain and own not in ("section", "div") else str(rng.choice(["div", "div", "section"]))
        # An element without a telling tag needs a telling name.
        attrs = named(names) if tag == own and own not in ("section", "div") else f' {rng.choice(["class", "id", "class"])}="{rng.choice(names)}"'
        inside = {
            "nav": lambda: links(rng.integers(2, 12)),
            "header": lambda: f"<h1>{words(1, 6)}</h1>" * int(rng.random() < 0.5) + f"<p>{words(1, 12)}</p>" + links(rng.integers(0, 6)),
            "footer": lambda: words(2, 25) if rng.random() < 0.6 else paragraphs(2) + links(rng.integers(0, 8)),
            "aside": lambda: f"<h3>{words(1, 4)}</h3>" + (links(rng.integers(1, 8)) if rng.random() < 0.5 else paragraphs(rng.integers(1, 4))),
            "comments": lambda: f"<h3>{words(1, 3)}</h3>" * int(rng.random() < 0.5) + "".join(f'<div{named(["comment", "reply", "comment-body"])}><p>{words(2, 60)}</p></div>' if rng.random() < 0.6 else f"<p>{words(2, 60)}</p>" for _ in range(rng.integers(1, 6))),
            "form": lambda: f"<p>{words(1, 15)}</p>" * rng.integers(0, 2) + f"<label>{words(1, 3)}</label>" * rng.integers(0, 3) + "<input name=q>" * rng.integers(0, 3) + f"<button>{words(1, 3)}</button>" * rng.integers(0, 2),
            "share": lambda: links(rng.integers(2, 5)),
        }.get(kind, lambda: words(2, 40) if rng.random() < 0.6 else paragraphs(rng.integers(1, 3)))
        return f"<{tag}{attrs}>{inside()}</{tag}>"

    keep = " keep=1"
    kinds = list(OTHER_PARTS)

    def article_part() -> str:
        draw = rng.random()
        if draw < 0.5:
            return paragraphs(rng.integers(1, 6), keep)
        if draw < 0.57:
            return f"<h2{keep}>{words(1, 9)}</h2>"
        if draw < 0.63:
            return f"<ul{keep}>" + "".join(f"<li{keep}>{words(1, 20)}</li>" for _ in range(rng.integers(1, 6))) + "</ul>"
        if draw < 0.67:
            return f"<blockquote{keep}>{paragraphs(1, keep)}</blockquote>"
        if draw < 0.71:
            return f"<table{keep}><tr{keep}><td{keep}>{words(1, 6)}</td><td{keep}>{words(1, 6)}</td></tr></table>"
        if draw < 0.74:
            return f"<pre{keep}>{words(3, 30)}</pre>"
        if draw < 0.77:
            return f"<figure{keep}><img src=x><figcaption{keep}>{words(2, 15)}</figcaption></figure>"
        return other(str(rng.choice(["ad", "notice", "share", "form", "aside", "nav", "comments"])))

    title = f"<h1{keep}>{words(1, 14)}</h1>" if rng.random() < 0.85 else ""
    tag = str(rng.choice(["article", "article", "main", "div", "div", "section"]))
    attrs = named(ARTICLE_NAMES) if tag in ("article", "main") else f' class="{rng.choice(ARTICLE_NAMES)}"'
    article = f"<{tag}{attrs}{keep}>{title}{''.join(article_part() for _ in range(rng.choice([1, 1, 2, 3, 5, 7])))}</{tag}>"
    for _ in range(rng.integers(0, 3)):
        outer = str(rng.choice(["div", "div", "main", "section"]))
        article = f"<{outer}{named(NEUTRAL_NAMES + ['content', 'main'])}{keep}>{article}{''.join(other(str(rng.choice(kinds))) for _ in range(rng.integers(0, 2)))}</{outer}>"
    before = "".join(other(str(k)) for k in rng.choice(["nav", "header", "notice", "ad", "form", "share"], rng.integers(0, 4)))
    after = "".join(other(str(k)) for k in rng.choice(["footer", "aside", "comments", "ad", "notice", "form", "share", "nav"], rng.integers(0, 5)))
    return f"<html><body>{before}{article}{after}</body></html>"


@dataclass
class BoostedTrees:
    """Full binary trees of equal depth: the feature and threshold of every inner node, the value
    of every leaf. ``names`` and ``tags`` number the yes-or-no features."""

    names: dict[str, int]
    tags: dict[str, int]
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds that each element belongs to the article, if the one around it does."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            total += leaves[at - (2**DEPTH - 1)]
        return total


NUMBERS = 14


def describe(page: Page, names: dict[str, int], tags: dict[str, int]) -> np.ndarray:
    """One row of features per element."""
    elements = page.elements
    n = len(elements)
    parent = np.fromiter((e.parent for e in elements), np.int64, n)
    own = np.array([(e.text, e.link, e.stops, e.pieces, 1) for e in elements], dtype=np.float32).reshape(n, 5)
    below = own.copy()
    order, siblings, alike = np.zeros(n, np.float32), np.zeros(n, np.float32), np.zeros(n, np.float32)
    by_tag: dict[tuple[int, str], int] = {}
    sums = below.tolist()
    for i in range(n - 1, 0, -1):
        p, s = sums[elements[i].parent], sums[i]
        for k in range(5):
            p[k] += s[k]
    below = np.array(sums, dtype=np.float32).reshape(n, 5)
    for i, e in enumerate(elements):
        if i:
            order[i] = siblings[e.parent]
            siblings[e.parent] += 1
            by_tag[e.parent, e.tag] = by_tag.get((e.parent, e.tag), 0) + 1
    for i, e in enumerate(elements):
        alike[i] = by_tag.get((e.parent, e.tag), 1)
    x = np.zeros((n, NUMBERS + len(names) + len(tags)), dtype=np.float32)
    text = below[:, 0] + 1
    up = np.maximum(parent, 0)
    x[:, :NUMBERS] = np.stack([
        np.log(text), below[:, 1] / text, below[:, 2] / text, text / below[:, 4], np.log(own[:, 0] + 1), below[:, 3] / below[:, 4],
        np.fromiter((e.depth for e in elements), np.float32, n), order, siblings[up], alike, siblings,
        text / text[0], text / text[up], below[up, 1] / text[up],
    ], axis=1)
    for i, e in enumerate(elements):
        if e.tag in tags:
            x[i, NUMBERS + len(names) + tags[e.tag]] = 1
        for name in e.names:
            if name in names:
                x[i, NUMBERS + names[name]] = 1
    return x


def grow(x: np.ndarray, y: np.ndarray, names: dict[str, int], tags: dict[str, int]) -> BoostedTrees:
    """Boost trees on the logistic loss, with splits sought among binned feature values."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x[:, :NUMBERS].T] + [np.array([0.5])] * (x.shape[1] - NUMBERS)
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    flat = bins + np.arange(x.shape[1]) * BINS
    base = math.log(y.mean() / (1 - y.mean()))
    margin = np.full(len(y), base)
    inner = 2**DEPTH - 1
    model = BoostedTrees(names, tags, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(len(y), np.int64)
        for node in range(inner):
            rows = np.nonzero(at == node)[0]
            if len(rows):
                keys, width = flat[rows].ravel(), x.shape[1]
                g = np.bincount(keys, np.repeat(slope[rows], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(keys, np.repeat(bend[rows], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[0, -1], h[0, -1]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                feature, cut = divmod(int(gain.argmax()), BINS)
                if gain[feature, cut] > 1e-3 and cut < len(edges[feature]):
                    model.features[t, node], model.thresholds[t, node] = feature, edges[feature][cut]
            at[rows] = 2 * node + 1 + (x[rows, model.features[t, node]] > model.thresholds[t, node])
        leaf = at - inner
        model.leaves[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += model.leaves[t][leaf]
    return model


@lru_cache(maxsize=1)
def article_model(seed: int = 5) -> BoostedTrees:
    """The trees, trained on composed pages; the same in every run."""
    rng = np.random.default_rng(seed)
    pages = [read_page(training_page(rng)) for _ in range(TRAINING_PAGES)]
    names = {w: i for i, w in enumerate(sorted({w for p in pages for e in p.elements for w in e.names}))}
    tags = {w: i for i, w in enumerate(sorted({e.tag for p in pages for e in p.elements}))}
    inside = [np.array([i > 0 and (e.parent == 0 or p.elements[e.parent].keep) for i, e in enumerate(p.elements)]) for p in pages]
    x = np.concatenate([describe(p, names, tags)[rows] for p, rows in zip(pages, inside)])
    y = np.concatenate([np.array([e.keep for e in p.elements], dtype=np.float64)[rows] for p, rows in zip(pages, inside)])
    return grow(x, y, names, tags)


def choose(page: Page, margins: np.ndarray) -> list[bool]:
    """The most likely choice of kept elements in which nothing is kept inside a dropped one."""
    elements = page.elements
    dropped, kept_so = (-np.logaddexp(0, margins)).tolist(), (-np.logaddexp(0, -margins)).tolist()
    # kept_so: log likelihood of keeping the element, with the best choice for all that it holds.
    for i in range(len(elements) - 1, 0, -1):
        kept_so[elements[i].parent] += max(kept_so[i], dropped[i])
    kept = [True] * len(elements)
    for i in range(1, len(elements)):
        kept[i] = kept[elements[i].parent] and kept_so[i] > dropped[i]
    return kept


def page_text(page: Page, kept: list[bool]) -> str:
    """Kept text, a line per block, with single spaces for white space."""
    lines: list[list[str]] = []
    last = None
    for block, element, text in page.texts:
        if kept[element]:
            if block != last:
                lines.append([])
                last = block
            lines[-1].append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines)))


def main_text(html: Column, model: BoostedTrees | None = None) -> Column:
    """The article in a column of whole web pages; empty for NULL and for pages without one."""
    trees = model or article_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            found = []
            for start in range(0, len(pages), 256):
                read = [read_page(html) for html in pages.iloc[start : start + 256]]
                margins = trees.margins(np.concatenate([describe(p, trees.names, trees.tags) for p in read]))
                ends = np.cumsum([len(p.elements) for p in read])
                found += [page_text(p, choose(p, m)) for p, m in zip(read, np.split(margins, ends[:-1]))]
            yield pd.Series(found, dtype=object)

    return extract(html)


def extracted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page with its main text and the number of characters (code points) in it."""
    found = read_table(spark, tables, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
