"""Extract the main text of web pages with a graphical model on the DOM tree.

Every element is content, frame (menus, notices, comments and the like) or neither.
Its own looks (tag, names, text length, links) give one piece of evidence; the
state of its parent gives the other: all that lies in a frame is frame, however
much it reads like an article.  Sum-product messages passed up and down the tree
turn both into the probability that the element is content.  The potentials are
trained on pages whose markup names the article, and then serve pages that don't.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 1500

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never shown as running text.
HIDDEN = frozenset("head title script style template noscript textarea select button svg iframe object canvas".split())
RAW = frozenset("script style textarea title".split())
# Part of the surrounding line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# A start tag of the key ends an open element of the value, if no container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                           "pre section table ul".split())
CONTAINERS = frozenset("ul ol dl table div section article main aside nav header footer body html td th blockquote form".split())

FRAME_TAGS = frozenset("nav header footer aside form fieldset menu dialog".split())
FRAME_NAMES = re.compile(r"(?<![a-z])(ads?|advert\w*|aside|banner|breadcrumbs?|comments?|comment-\w+|consent|cookies?|disqus|footer|form|gdpr|header|menu|"
                         r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|"
                         r"social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])")
CONTENT_NAMES = re.compile(r"(?<![a-z])(article|body-text|content|entry|main|post|story|text)(?![a-z])")

OTHER_MARKUP = r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
TAG_NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
TOKEN = re.compile(rf"{OTHER_MARKUP}|{TAG_NAME}((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S)
# A quote that never closes would hide the rest of the page, so from there on tags end at the next ">".
TOKEN_UNQUOTED = re.compile(rf"{OTHER_MARKUP}|{TAG_NAME}([^>]*+)>|[^<]+|<", re.S)
TAG_BEGINS = re.compile(r"</?[a-zA-Z]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")

# Chance that an element is no frame although its tag, or a name or a clearer tag, says so; it may wrap the whole page.
WRAPS, WRAPS_DESPITE_NAME = 0.05, 0.001
WRAPPER_TAGS = frozenset(["form", "header"])
# Chance that such an element stands inside a frame, as comments do in articles of their own.
FRAMED = {"main": 0.0, "article": 0.01}

# Lists and tables belong to the article that holds them, whatever they look like, and say nothing about it.
PARTS = frozenset("ul ol li dl dt dd table caption thead tbody tfoot tr td th".split())

FEATURES = ("bias", "article or main", "frame tag", "frame name", "content name", "heading or paragraph", "list", "text length", "links", "sentences")
# Weights before training; markup that no training page shows keeps them.
PRIOR = np.array([-0.5, 5.0, -5.0, -5.0, 1.0, 0.5, -0.5, 0.5, -3.0, 0.5])


class Page:
    """Elements of a page in page order, and its runs of text with the element each belongs to."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.names = ["#page"], [0], [""]
        self.runs: list[tuple[int, str]] = []
        self.linked = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        open_, pieces, link, hidden, at, end = [0], [], 0, 0, 0, len(source)

        def close_run() -> None:
            text = SPACE.sub(" ", "".join(pieces)).strip()
            pieces.clear()
            if text:
                self.runs.append((open_[-1], text))

        token, last_tag, held = TOKEN, source.rfind(">"), Counter()
        while at < end:
            if at > last_tag:  # no tag can follow, so none is looked for
                text = "" if hidden else html.unescape(source[at:].partition("<!--")[0])
                pieces.append(text)
                self.linked[open_[-1]] += len(text) * link
                break
            m = token.match(source, at)
            if m[0] == "<" and token is TOKEN and TAG_BEGINS.match(source, at):
                token = TOKEN_UNQUOTED
                continue
            at, tag = m.end(), (m[2] or "").lower()
            if not tag:
                if m[0][0] != "<" or m[0] == "<":
                    if not hidden:
                        text = html.unescape(m[0])
                        pieces.append(text)
                        if link:
                            self.linked[open_[-1]] += len(text)
                elif not hidden and m[0].startswith("<!--"):
                    continue
            elif tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link = 0 if m[1] else 1
            elif tag in INLINE or tag in VOID:
                if tag == "hr":
                    close_run()
            elif tag in HIDDEN:
                if tag in RAW:
                    if not m[1]:  # all up to the end tag is no markup
                        closing = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                        at = closing.end() if closing else end
                elif m[1]:
                    hidden = max(hidden - 1, 0)
                elif not m[3].endswith("/"):
                    hidden += 1
            elif m[1]:
                if held[tag]:
                    close_run()
                    while True:
                        ended = self.tag[open_.pop()]
                        held[ended] -= 1
                        if ended == tag:
                            break
            else:
                if tag in ("body", "article", "main"):
                    hidden = 0  # an unclosed head ends here
                close_run()
                link = 0
                self._end_implied(open_, held, tag)
                held[tag] += 1
                self.tag.append(tag)
                self.parent.append(open_[-1])
                self.linked.append(0)
                self.names.append(" ".join(filter(None, (x for n in NAMES.findall(m[3]) for x in n))).lower() if m[3] else "")
                open_.append(len(self.tag) - 1)
        close_run()

    def _end_implied(self, open_: list[int], held: Counter, tag: str) -> None:
        ends = ENDS.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        if not any(held[t] for t in ends):
            return
        for depth in range(len(open_) - 1, 0, -1):
            if self.tag[open_[depth]] in ends:
                held.subtract(self.tag[i] for i in open_[depth:])
                del open_[depth:]
                return
            if self.tag[open_[depth]] in CONTAINERS and self.tag[open_[depth]] not in ends:
                return

    def features(self) -> np.ndarray:
        """One row per element; text counts for the element that directly holds it."""
        x = np.zeros((len(self.tag), len(FEATURES)))
        length, stops = np.zeros(len(self.tag)), np.zeros(len(self.tag))
        for i, text in self.runs:
            length[i] += len(text)
            stops[i] += text.count(". ") + text.endswith((".", "!", "?"))
        x[:, 0] = 1
        x[:, 1] = [t in ("article", "main") for t in self.tag]
        x[:, 2] = [t in FRAME_TAGS for t in self.tag]
        x[:, 3] = [bool(n and FRAME_NAMES.search(n)) for n in self.names]
        x[:, 4] = [bool(n and CONTENT_NAMES.search(n)) for n in self.names]
        x[:, 5] = [t in ("p", "h1", "h2", "h3", "h4", "blockquote", "pre") for t in self.tag]
        x[:, 6] = [t in ("ul", "ol", "li", "table", "tr", "td") for t in self.tag]
        x[:, 7] = np.minimum(np.log1p(length) / 5, 2)
        x[:, 8] = np.array(self.linked) / np.maximum(length, 1)
        x[:, 9] = np.minimum(stops, 3) / 3
        x[:, 8] = np.minimum(x[:, 8], 1)
        return x

    def frame_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each element to begin no frame, and to lie within one."""
        named = np.array([bool(n and FRAME_NAMES.search(n)) for n in self.names])
        begins = [1.0 if t not in FRAME_TAGS else WRAPS if t in WRAPPER_TAGS else WRAPS_DESPITE_NAME for t in self.tag]
        within = [1.0 if n else FRAMED.get(t, 1.0) for t, n in zip(self.tag, named.tolist(), strict=True)]
        return np.where(named, WRAPS_DESPITE_NAME, begins), np.array(within)

    def marked_content(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Which elements the markup itself calls content, and which are frame; None if it names no article."""
        inside, framed = np.zeros(len(self.tag), bool), np.zeros(len(self.tag), bool)
        for i in range(1, len(self.tag)):
            framed[i] = framed[self.parent[i]] or self.tag[i] in FRAME_TAGS or bool(FRAME_NAMES.search(self.names[i]))
            inside[i] = inside[self.parent[i]] or self.tag[i] in ("article", "main")
        return (inside & ~framed, framed) if inside.any() else None


NEVER = -math.inf


def log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers that are given by their logarithms."""
    if a < b:
        a, b = b, a
    return a if b == NEVER else a + math.log1p(math.exp(b - a))


class ContentModel:
    """Evidence weights of an element and the odds of its state given its parent's."""

    def __init__(self, weights: np.ndarray = PRIOR, follows: np.ndarray | None = None) -> None:
        self.weights = weights
        # rows: parent not content, parent content; columns: this element not content, content
        self.follows = np.array([[0.9, 0.1], [0.05, 0.95]]) if follows is None else follows

    def marginals(self, page: Page) -> np.ndarray:
        """Probability that each element is content, by one pass up and one pass down the tree.

        All chances are logarithms, as the product over thousands of children is too small for a number.
        """
        evidence = np.clip(page.features() @ self.weights, -30, 30)
        plain, within = page.frame_odds()
        with np.errstate(divide="ignore"):
            frees, begins, within = np.log(plain).tolist(), np.log1p(-plain).tolist(), np.log(within)
            (stay, enter), (leave, keep) = np.log(self.follows).tolist()
        either = np.logaddexp(0, evidence)
        up = np.column_stack([-either, evidence - either, within]).tolist()
        part = [t in PARTS for t in page.tag]
        message = [(0.0, 0.0, 0.0)] * len(up)
        for i in range(len(up) - 1, 0, -1):  # children come after their parents
            no, yes, frame = up[i]
            if part[i]:
                as_other = as_content = log_sum(no, yes)
            else:
                as_other, as_content = log_sum(stay + no, enter + yes), log_sum(leave + no, keep + yes)
            if begins[i] != NEVER:
                framed = begins[i] + frame
                as_other, as_content = log_sum(frees[i] + as_other, framed), log_sum(frees[i] + as_content, framed)
            message[i] = (as_other, as_content, frame)
            parent = up[page.parent[i]]
            parent[0] += as_other
            parent[1] += as_content
            parent[2] += frame
        no, yes, _ = up[0]
        total = log_sum(no, yes)
        belief = [(no - total, yes - total, NEVER)] + [(NEVER, NEVER, NEVER)] * (len(up) - 1)
        for i in range(1, len(up)):
            # what is known of the parent without what this element told it
            other, content, frame = (x - m if m != NEVER else NEVER for x, m in zip(belief[page.parent[i]], message[i], strict=True))
            no, yes, within_frame = up[i]
            if part[i]:
                no, yes = other + stay + no, log_sum(other + enter + yes, content + log_sum(no, yes))
            else:
                no, yes = no + log_sum(other + stay, content + leave), yes + log_sum(other + enter, content + keep)
            if begins[i] != NEVER:
                frame = log_sum(begins[i] + log_sum(other, content), frame)
            no, yes, frame = frees[i] + no, frees[i] + yes, within_frame + frame
            total = log_sum(log_sum(no, yes), frame)
            belief[i] = (no - total, yes - total, frame - total)
        return np.exp([b[1] for b in belief])

    def text(self, source: str | None) -> str:
        """Main text: blocks in page order, joined by an empty line; empty for null, empty and all-frame pages."""
        if not source:
            return ""
        page = Page(source)
        content = self.marginals(page) > 0.5
        return "\n\n".join(text for i, text in page.runs if content[i])


def fit_content(pages: list[str], steps: int = 300, rate: float = 0.5, hold: float = 0.02) -> ContentModel:
    """Train on the pages whose markup names the article; the others, and no pages at all, leave the prior."""
    x, y, pairs = [], [], np.array([[9.0, 1.0], [0.5, 9.5]])
    for source in pages:
        page = Page(source or "")
        marked = page.marked_content()
        if marked is None:
            continue
        truth, framed = marked
        x.append(page.features()[~framed])
        y.append(truth[~framed])
        free = np.flatnonzero(~framed[1:]) + 1
        np.add.at(pairs, (truth[np.array(page.parent, int)[free]].astype(int), truth[free].astype(int)), 1)
    if not x:
        return ContentModel()
    x, y, weights = np.vstack(x), np.concatenate(y).astype(float), PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= rate * (x.T @ (p - y) / len(y) + hold * (weights - PRIOR))
    # the share of content among all elements is in the parent's message already
    weights[0] -= np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    return ContentModel(weights, pairs / pairs.sum(1, keepdims=True))


def extract_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """page_id, url and text of every row of ``pages``.

    The model learns from about ``training_pages`` pages, chosen by a hash of the
    id; every page is read whole.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    share = training_pages / max(pages.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("page_id", F.lit("content")), 11) / F.lit(float(2**53))
    sample = pages.where(draw < share).where(F.length("html") < 200_000)
    model = fit_content([r["html"] for r in sample.select("page_id", "html").orderBy("page_id", "html").collect()])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [model.text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return pages.mapInArrow(extracted, "page_id bigint, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each row of ``pages`` and its length in characters."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
