"""Extract the main text of HTML pages with a linear-chain conditional random field.

The blocks of a page are labelled in one go as main text or not: each by its ancestor elements, their
class names and its own text, and together by how labels follow each other. The model is trained on the
driver from labelled pages and applied to whole pages in Arrow batches, with Viterbi decoding.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_lake.llm.html_blocks import Block, leaf_blocks

# Elements and class names that hold articles on common sites.
MAIN = ("article", "main", 'div class="content"', 'div class="post-content entry"', 'section class="article-body"',
        'div id="main-content"', 'article class="story text"', 'div itemprop="articleBody"', 'div role="main"')
# The same for the rest of a page, by the kind of text that is found there.
MENUS = ("nav", 'div class="menu"', 'ul class="navigation nav-bar"', 'div class="breadcrumbs"', 'div class="related links"',
         'div class="share social"', 'div id="toc"', 'aside class="sidebar widget"')
PROSE = ('div class="ad"', 'div class="advert advertisement sponsored"', 'div class="promo banner ads"',
         'div class="cookie-notice consent"', 'div class="notice alert popup"', 'aside', 'aside class="sidebar"',
         'div class="newsletter subscribe"', 'form', 'form class="login search"', 'div class="sidebar"')
COMMENTS = ('section class="comments"', 'div id="comments"', 'div class="comment reply"', 'ol class="comment-list discussion"')
TOPS, ENDS = ("header", 'div class="header masthead"', 'header class="site-header"'), ("footer", 'div class="footer"', 'div id="footer" class="copyright legal"')


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, set[str]]]:
    """Training pages: made-up words in common page layouts, each with the texts of its main blocks."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("bdfglmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high)))
        return text.capitalize()

    def inside(element: str, content: str) -> str:
        return f"<{element}>{content}</{element.split()[0]}>"

    def prose(count: int, keep: set[str] | None) -> str:
        out = []
        for _ in range(count):
            text = words(1, 60) + rng.choice(("." * 4 + "!?:") + " ").strip()
            if keep is not None:
                keep.add(text)
            link = rng.random() < 0.1
            out.append(inside(rng.choice(("p", "p", "p", "p", "div", "li", "blockquote", "h2")), f'<a href="/x">{text}</a>' if link else text))
            if keep is not None and rng.random() < 0.15:
                items = [words(2, 9) for _ in range(rng.randint(2, 5))]
                keep.update(items)
                outer, inner = rng.choice((("ul", "li"), ("ol", "li"), ("tr", "td"), ("dl", "dd")))
                out.append(inside(outer, "".join(inside(inner, i) for i in items)))
        return "".join(out)

    def menu(element: str) -> str:
        return inside(element, "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(2, 7))) + "</ul>")

    pages = []
    for _ in range(n):
        keep: set[str] = set()
        title = words(2, 10)
        keep.add(title)
        extra = lambda: rng.choice((menu(rng.choice(MENUS)), inside(rng.choice(PROSE), prose(rng.randint(1, 2), None)),
                                    inside(rng.choice(PROSE), words(4, 20) + ".")))
        article = inside("h1", title) + prose(rng.randint(1, 5), keep)
        if rng.random() < 0.4:
            article += extra() + prose(rng.randint(1, 4), keep)
        comments = inside(rng.choice(COMMENTS), prose(rng.randint(1, 4), None)) if rng.random() < 0.4 else ""
        within = rng.random() < 0.4
        parts = [inside(rng.choice(TOPS), inside(rng.choice(("p", "h1", "div")), words(1, 5))) if rng.random() < 0.5 else "", menu(rng.choice(MENUS)),
                 *(extra() for _ in range(rng.randint(0, 2))), inside(rng.choice(MAIN), article + comments * within), comments * (not within),
                 *(extra() for _ in range(rng.randint(0, 2))), inside(rng.choice(ENDS), rng.choice(("© ", "")) + words(2, 12) + rng.choice((".", "")))]
        body = "".join(parts)
        pages.append((f"<html><body>{inside('div class="page wrapper"', body) if rng.random() < 0.3 else body}</body></html>", keep))
    return pages


class MainTextModel:
    """Weights of a two-label conditional random field: label 1 is main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.follows = [[0.0, 0.0], [0.0, 0.0]]
        self.known: dict[frozenset[str], float] = {}

    def scores(self, blocks: Sequence[Block]) -> list[float]:
        """How much each block on its own speaks for label 1."""
        out = []
        for block in blocks:
            around = self.known.get(block.around)
            if around is None:
                around = sum(self.weights.get(f, 0.0) for f in block.around)
                if len(self.known) < 100_000:
                    self.known[block.around] = around
            out.append(around + sum(self.weights.get(f, 0.0) for f in block.own))
        return out

    def learn(self, blocks: Sequence[Block], labels: Sequence[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a page's labels, by forward and backward sums."""
        self.known.clear()
        scores, f = self.scores(blocks), self.follows
        join = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        ahead, back = [(0.0, scores[0])], [(0.0, 0.0)]
        for s in scores[1:]:
            a, b = ahead[-1]
            ahead.append((join(a + f[0][0], b + f[1][0]), s + join(a + f[0][1], b + f[1][1])))
        for s in reversed(scores[1:]):
            a, b = back[-1]
            back.append((join(f[0][0] + a, f[0][1] + s + b), join(f[1][0] + a, f[1][1] + s + b)))
        back.reverse()
        total = join(*ahead[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(scores)):
            for x in (0, 1):
                for y in (0, 1):
                    chance = math.exp(ahead[i - 1][x] + f[x][y] + scores[i] * y + back[i][y] - total)
                    change[x][y] += (labels[i - 1] == x and labels[i] == y) - chance
        for i, block in enumerate(blocks):
            step = rate * (labels[i] - math.exp(ahead[i][1] + back[i][1] - total))
            for name in (*block.around, *block.own):
                self.weights[name] = self.weights.get(name, 0.0) * (1 - 1e-4 * rate) + step
        for x in (0, 1):
            for y in (0, 1):
                f[x][y] += rate * change[x][y]

    def label(self, blocks: Sequence[Block]) -> list[int]:
        """The most probable sequence of labels (Viterbi)."""
        f, best, back = self.follows, (0.0, 0.0), []
        for i, s in enumerate(self.scores(blocks)):
            ways = [[best[x] + (f[x][y] if i else 0.0) for x in (0, 1)] for y in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = (max(ways[0]), max(ways[1]) + s)
        labels = [int(best[1] > best[0])] if back else []
        for came_from in reversed(back[1:]):
            labels.append(came_from[labels[-1]])
        return labels[::-1]

    def extract(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return "\n".join(b.text for b, keep in zip(blocks, self.label(blocks)) if keep)


def fit_main_text_model(pages: Sequence[tuple[str, set[str]]], epochs: int = 6, rate: float = 0.1) -> MainTextModel:
    """Learn from ``(html, texts of the main blocks)`` pages; their number bounds the work on the driver."""
    model = MainTextModel()
    parsed = [(blocks, [int(b.text in keep) for b in blocks]) for page, keep in pages if (blocks := leaf_blocks(page))]
    for epoch in range(epochs):
        for blocks, labels in parsed:
            model.learn(blocks, labels, rate / (1 + epoch))
    model.known.clear()
    return model


def main_text(html: str, model: MainTextModel) -> Column:
    """The main text of a page, its blocks joined by line ends; empty for NULL and for pages without any."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(page) for page in pages], dtype=object)

    return extracted(F.col(html))
