"""Main text of web pages by a tree-structured graphical model.

A page is a tree of block elements with runs of text as leaves. Each node is either content or boilerplate. Potentials
score what a node looks like (the role its tag and attributes name; a text's length and share of links) and how a
child's label follows its parent's. Sum-product messages, first up and then down the tree, give each run of text its
exact marginal probability of being content.

The potentials are shares counted over labelled pages: those whose markup names the main text (``article``, ``main``).
The model then carries over to pages whose markup says less. Lower bounds on the shares stand for what the labelled
pages happen to lack. Parts named as menus, comments, adverts and the like are never content.

Defined results: null, empty or textless pages have an empty text; unclosed and stray tags are read as browsers do;
white space within a block becomes one space, and blocks are joined by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices
from ledgerlens.llm.tables import read_pages

LABELLED_PAGES = 2000
#: A text says less about its label than its neighbours' texts suggest, since they look alike; its evidence is damped.
TEXT_WEIGHT = 0.25

# Elements that never hold readable text of the page.
UNREAD = {"script", "style", "title", "noscript", "template", "svg", "math", "select", "textarea", "button", "iframe",
          "object", "canvas", "audio", "video", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
# An opening tag ends an open element of these tags, unless one of the limits stands between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Words in tags, classes, ids and roles that name a part of the page.
MAIN = {"article", "main", "articlebody", "content", "post", "entry", "story", "body-text"}
ASIDE = {"nav", "navigation", "navbar", "menu", "footer", "aside", "sidebar", "ad", "ads", "advert", "advertisement", "banner",
         "promo", "sponsor", "sponsored", "cookie", "cookies", "consent", "notice", "alert", "newsletter", "subscribe", "signup",
         "share", "sharing", "social", "related", "recommended", "comment", "comments", "reply", "replies", "respond", "disqus",
         "form", "login", "search", "breadcrumb", "breadcrumbs", "pagination", "pager", "copyright", "legal", "widget", "popup",
         "modal", "overlay", "complementary", "contentinfo", "toolbar", "masthead", "fieldset"}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words that make a name speak of the whole page, as in "has-sidebar" or "content-sidebar-wrap".
WHOLE = {"wrap", "wrapper", "container", "layout", "page", "has", "with", "no", "site"}
# Least shares, whatever the labelled pages hold.
LEAST_NODE, LEAST_NAMED, LEAST_EDGE = 0.02, 1e-6, 0.02


def _role(tag: str, attributes: list[tuple[str, str | None]]) -> str:
    names = {tag}
    for key, value in attributes:
        if value and key in ("class", "id", "role", "itemprop"):
            names.update(name.lower() for name in _NAMES.findall(value))
    if names & ASIDE and not names & WHOLE and tag not in ("html", "body"):
        return "role:aside"
    if "header" in names:
        return "role:header"
    return "role:main" if names & MAIN else "role:heading" if tag in ("h1", "h2", "h3") else "role:none"


class Page(HTMLParser):
    """The tree of a page: for each node its parent and feature, and its text where it is a run of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.feature, self.text = [-1], ["role:none"], [None]
        self.open = [("", 0)]
        self.parts, self.linked, self.in_link, self.unread = [], 0, False, ""
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            length = 0 if len(text) < 25 else 1 if len(text) < 80 else 2 if len(text) < 250 else 3
            self.parent.append(self.open[-1][1])
            self.feature.append(f"text:{length}{'linked' if 2 * self.linked > len(text) else ''}")
            self.text.append(text)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
        elif tag in VOID:
            self.parts.append(" ")
        elif tag in INLINE and (tag == "a" or not attrs or _role(tag, attrs) != "role:aside"):
            self.in_link = self.in_link or tag == "a"
        else:
            self._end_text()
            self.in_link = False
            if tag not in INLINE and self.open[-1][0] == "p":
                self.open.pop()
            if tag in ENDS:
                ended, limits = ENDS[tag]
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k][0] in limits:
                        break
                    if self.open[k][0] in ended:
                        del self.open[k:]
                        break
            self.parent.append(self.open[-1][1])
            self.feature.append(_role(tag, attrs))
            self.text.append(None)
            self.open.append((tag, len(self.parent) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag == self.unread:
                self.unread = ""
            return
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._end_text()
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def markup_labels(page: Page) -> list[int] | None:
    """1 for nodes in the part that the markup names as main text, else 0; None if it names none."""
    labels = [0]
    for parent, feature in zip(page.parent[1:], page.feature[1:]):
        labels.append(int(feature not in ("role:aside", "role:header") and (labels[parent] == 1 or feature == "role:main")))
    return labels if any(labels) else None


class Model:
    """Potentials of the tree, from counts of (feature, label) and (edge from the parent's label, label)."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        counts = Counter(counts)
        self.node: dict[str, tuple[float, float]] = {}
        for kind in ("role", "text"):
            total = [sum(n for (f, y), n in counts.items() if y == label and f.startswith(kind)) or 1 for label in (0, 1)]
            weight = TEXT_WEIGHT if kind == "text" else 1.0
            for feature in {f for f, _ in counts if f.startswith(kind)}:
                least = LEAST_NAMED if feature == "role:main" else LEAST_NODE
                self.node[feature] = tuple(max(least, counts[feature, y] / total[y]) ** weight for y in (0, 1))
        self.node["role:aside"] = (1.0, 0.0)
        self.node.setdefault("role:main", (LEAST_NAMED, 1.0))
        edges = [[counts[f"edge:{p}", y] + 1.0 for y in (0, 1)] for p in (0, 1)]
        self.edge = [[min(1 - LEAST_EDGE, max(LEAST_EDGE, n / sum(row))) for n in row] for row in edges]

    def marginals(self, page: Page) -> list[float]:
        """The probability that each node is content. Parents stand before their children."""
        (e00, e01), (e10, e11) = self.edge
        belief = [list(self.node.get(f, (1.0, 1.0))) for f in page.feature]
        message = [(1.0, 1.0)] * len(belief)
        for k in range(len(belief) - 1, 0, -1):
            b0, b1 = belief[k]
            m0, m1 = e00 * b0 + e01 * b1, e10 * b0 + e11 * b1
            m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
            message[k] = (m0, m1)
            above = belief[page.parent[k]]
            a0, a1 = above[0] * m0, above[1] * m1
            above[0], above[1] = a0 / (a0 + a1), a1 / (a0 + a1)
        belief[0] = [1.0, 0.0]  # the page as a whole is not its main text
        for k in range(1, len(belief)):
            above, (m0, m1) = belief[page.parent[k]], message[k]
            p0, p1 = above[0] / m0, above[1] / m1
            b0, b1 = belief[k][0] * (p0 * e00 + p1 * e10), belief[k][1] * (p0 * e01 + p1 * e11)
            belief[k] = [b0 / (b0 + b1), b1 / (b0 + b1)]
        return [b[1] for b in belief]

    def main_text(self, html: str | None) -> str:
        page = Page(html or "")
        return " ".join(t for t, p in zip(page.text, self.marginals(page)) if t and p > 0.5)


def fit(pages: DataFrame, most: int = LABELLED_PAGES) -> Model:
    """Learn the potentials from about ``most`` pages whose markup names their main text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for html in batch.column("html").to_pylist():
                page = Page(html or "")
                labels = markup_labels(page)
                if labels:
                    counts.update(zip(page.feature[1:], labels[1:]))
                    counts.update((f"edge:{labels[p]}", y) for p, y in zip(page.parent[1:], labels[1:]))
            yield pa.record_batch([pa.array([f for f, _ in counts], pa.string()), pa.array([y for _, y in counts], pa.int32()),
                                   pa.array(list(counts.values()), pa.int64())], ["feature", "label", "n"])

    sample = pages.select("html").sample(min(1.0, most / max(1, pages.count())), seed=3)
    counts = sample.mapInArrow(run, "feature string, label int, n bigint").groupBy("feature", "label").agg(F.sum("n").alias("n"))
    return Model({(r["feature"], r["label"]): float(r["n"]) for r in counts.collect()})  # a few dozen rows


def with_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url and the main ``text`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = pages.select("page_id", "url", "html")
    return columns.mapInArrow(run, columns.schema[:2].add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_pages(spark, folder)
    return with_main_text(pages, fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
