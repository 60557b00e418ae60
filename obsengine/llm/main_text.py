"""Main text of web pages: boosted trees over page elements, decoded along the element tree.

Each block element gets features of its subtree (size, links, children), of
its name and attribute words, its depth and its siblings. Boosted trees turn
them into evidence for or against main text. Decoding then finds the labelling
of the whole tree with the most evidence in which a change between an element
and its parent has a price, so an element and its ancestors don't contradict
each other on weak grounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import last_of_first, read_table

#: Most pages that the trees learn from.
TRAINING_PAGES = 400
#: Evidence that a change of label between an element and its parent costs.
CHANGE = 1.0

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|$))", re.S | re.I)
_BLOCKS = frozenset("html head title body div section article main header footer nav aside menu form fieldset button dialog p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
                    "table thead tbody tfoot tr td th blockquote pre figure figcaption address details summary hr".split())
#: Elements that end by themselves when one of the same row begins.
_ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ASIDE = re.compile(r"\b(?:nav|header|footer|aside|menu|form|button|dialog|title|head|ad|ads|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|comments?|replies|reply|respond|"
                    r"cookies?|notice|consent|popup|modal|newsletter|subscribe|share|social|related|recommend\w*|breadcrumbs?|widget|pagination|copyright|navbar|navigation|toolbar|login|signup|search)\b")
_MAIN = re.compile(r"\b(?:article|main|content|post|entry|story|body text|text)\b")


class Page:
    """Block elements of a page in order: parents, names, text pieces and features."""

    def __init__(self, html: str):
        self.parent, self.words, self.names, self.texts = [-1], [""], ["html"], []
        self.chars, self.linked = [0], [0]
        stack, at, link, run = [0], 0, False, []

        def text(end: int) -> None:
            if end > at:
                run.append(html[at:end])
                if link:
                    self.linked[stack[-1]] += end - at

        def flush() -> None:
            if run:
                joined = " ".join(unescape("".join(run)).split())
                run.clear()
                if joined:
                    self.texts.append((stack[-1], joined))
                    self.chars[stack[-1]] += len(joined)

        for m in _TOKEN.finditer(html):
            text(m.start())
            at = m.end()
            closing, name = m[2], (m[3] or "").lower()
            if name == "a":
                link = not closing
            elif name == "br":
                run.append(" ")
            if name not in _BLOCKS:
                continue
            flush()
            link = False
            if closing:
                if name in (self.names[i] for i in stack[1:]):
                    while self.names[stack.pop()] != name:
                        pass
                continue
            if name in ("html", "hr"):
                continue
            if name not in ("li", "td", "th", "tr", "dt", "dd") and self.names[stack[-1]] == "p" and len(stack) > 1:
                stack.pop()
            elif self.names[stack[-1]] in _ENDS_ITSELF and name in _ENDS_ITSELF[self.names[stack[-1]]]:
                stack.pop()
            self.parent.append(stack[-1])
            self.names.append(name)
            self.words.append(name + " " + re.sub(r"[^a-z]+", " ", " ".join(re.findall(r"(?:class|id|role)\s*=\s*(\"[^\"]*|'[^']*|[^\s>]+)", m[4].lower()))))
            self.chars.append(0)
            self.linked.append(0)
            stack.append(len(self.parent) - 1)
        text(len(html))
        flush()

    def features(self) -> np.ndarray:
        """One row for each element; the first four columns come from names and attributes."""
        n = len(self.parent)
        chars, linked, count, depth = np.array(self.chars, float), np.array(self.linked, float), np.zeros(n), np.zeros(n)
        aside = np.array([bool(_ASIDE.search(w)) for w in self.words], float)
        main = np.array([bool(_MAIN.search(w)) for w in self.words], float)
        under_aside, under_main, own = aside.copy(), main.copy(), chars.copy()
        for i in range(1, n):
            p = self.parent[i]
            depth[i] = depth[p] + 1
            under_aside[i], under_main[i] = max(aside[i], under_aside[p]), max(main[i], under_main[p])
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            count[p] += 1
        parent = np.maximum(self.parent, 0)
        return np.column_stack([aside, under_aside, main, under_main, np.log1p(own), np.log1p(chars), linked / np.maximum(chars, 1), count, depth,
                                chars / np.maximum(chars[parent], 1), np.log1p(chars[parent] / np.maximum(count[parent], 1)), chars / max(1, chars[0])])

    def main_text(self, evidence: np.ndarray) -> str:
        """Texts of the elements that the best labelling of the tree takes."""
        n = len(self.parent)
        out, taken = np.zeros(n).tolist(), evidence.tolist()
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            out[p] += max(out[i], taken[i] - CHANGE)
            taken[p] += max(taken[i], out[i] - CHANGE)
        label = [taken[0] > out[0]] + [False] * (n - 1)
        for i in range(1, n):
            label[i] = taken[i] >= out[i] - CHANGE if label[self.parent[i]] else taken[i] - CHANGE > out[i]
        return "\n\n".join(t for i, t in self.texts if label[i])


class Boosted:
    """Gradient-boosted trees of depth two for a yes-or-no target."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3):
        self.trees, score = [], np.zeros(len(y))
        cuts = [np.unique(np.quantile(x[:, k], np.linspace(0.02, 0.98, 25))) for k in range(x.shape[1])] if len(y) else []
        for _ in range(rounds if len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            g, h = y - p, p * (1 - p)
            top = self._split(x, g, h, cuts)
            tree = [top]
            for side in (x[:, top[0]] <= top[1], x[:, top[0]] > top[1]):
                k, cut = self._split(x[side], g[side], h[side], cuts)
                low = x[side][:, k] <= cut
                leaves = [rate * g[side][s].sum() / (h[side][s].sum() + 5) for s in (low, ~low)]
                tree.append((k, cut, *leaves))
            self.trees.append(tree)
            score += self._value(tree, x)

    @staticmethod
    def _split(x: np.ndarray, g: np.ndarray, h: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
        best = (-1.0, 0, 0.0)
        for k, own in enumerate(cuts):
            at = np.searchsorted(own, x[:, k])
            a, b = (np.cumsum(np.bincount(at, v, len(own) + 1)) for v in (g, h))
            gain = a ** 2 / (b + 5) + (a[-1] - a) ** 2 / (b[-1] - b + 5)
            i = int(gain[:-1].argmax())
            best = max(best, (float(gain[i]), k, float(own[i])))
        return best[1:]

    @staticmethod
    def _value(tree: list, x: np.ndarray) -> np.ndarray:
        (k, cut), low, high = tree
        side = lambda t: np.where(x[:, t[0]] <= t[1], t[2], t[3])
        return np.where(x[:, k] <= cut, side(low), side(high))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sum((self._value(t, x) for t in self.trees), np.zeros(len(x)))


def learn(pages: list[str]) -> Boosted:
    """Trees from pages that mark up their main text.

    An element is an example if it lies in an element named as main text and in
    none named as something else. Each also counts without these names, so
    that size, links and siblings decide where a page has no such names.
    """
    rows = [Page(h).features() for h in pages]
    rows = [r for r in rows if r[:, 3].any()]
    x = np.concatenate([np.zeros((0, 12)), *rows])
    y = ((x[:, 3] > 0) & (x[:, 1] == 0)).astype(float)
    plain = x.copy()
    plain[:, [0, 1, 2, 3]] = 0
    return Boosted(np.concatenate([x, x, plain]), np.concatenate([y, y, y]))


def with_main_text(pages: DataFrame) -> DataFrame:
    """The rows of `pages` (page_id, url, html) as page_id, url, text.

    `text` has the main text's blocks in page order, parted by empty lines,
    with character references decoded. Null and empty pages, and pages without
    main text, give an empty text.
    """
    pages = pages.select("page_id", "url", "html")
    known, order = pages.where("html is not null").select("html"), F.xxhash64("html")
    last = last_of_first(known.select(order.alias("key")), TRAINING_PAGES)
    sample = known.where(order <= F.lit(last).cast("long")).distinct().orderBy(order).toArrow()["html"].to_pylist()
    trees = learn(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for k in range(0, batch.num_rows, 500):
                part = [Page(h or "") for h in batch["html"][k:k + 500].to_pylist()]
                rows = [p.features() for p in part]
                evidence = np.split(trees(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts += [p.main_text(e) for p, e in zip(part, evidence)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.mapInArrow(extract, pages.select("page_id", "url", F.col("html").alias("text")).schema)


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every row of `pages`, with its length."""
    return with_main_text(read_table(spark, table_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
