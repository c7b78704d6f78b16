"""Main text of web pages, by a recurrent network that labels their blocks.

A page is read as the sequence of its text blocks.  Each block is a vector of its
open tags with their classes and ids, its hashed words, its length and the share of
its text in links.  A bidirectional LSTM reads the whole sequence in both directions
and gives each block the probability of belonging to the article.

The network is trained on a bounded sample of pages.  Where a page marks its article
with ``article`` or ``main``, these marks are the labels; the blocks are then also set
into other usual layouts, so that the network learns more than one site's habits.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import find_words, text_buffers

PATH_SLOTS, WORD_SLOTS, NUMBERS = 256, 32, 3
INPUTS = PATH_SLOTS + WORD_SLOTS + NUMBERS
CELLS = 16
LEARNING_PAGES = 400
STEPS, PAGES_PER_STEP, MOST_LEARNING_BLOCKS = 400, 16, 48
PAGES_AT_ONCE = 256

#: Elements whose content is no text of the page.
HIDDEN = "script|style|template|noscript|title|svg|iframe|select|textarea|object"
#: Elements inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same name.
REPEATED = frozenset("p li dt dd tr td th option".split())

#: Usual marks of articles and of what surrounds them, as tags, classes and ids.
ARTICLE_MARKS = (
    "article", "main", "div content", "div post", "div entry content", "div story", "section article body", "div text", "div", "section",
)
OTHER_MARKS = (
    "nav", "header", "footer", "aside", "form", "div menu", "div navbar", "div sidebar", "div ad", "div ads", "div advert",
    "div advertisement", "div sponsored", "div promo", "div banner", "div cookie notice", "div cookies", "div consent",
    "div notice", "div popup", "div newsletter", "div subscribe", "div comments", "section comment", "div reply", "ol comments",
    "div related", "div share", "div social", "ul breadcrumb", "div footer", "div header", "div login", "div widget",
)
ARTICLE_BLOCKS = ("p", "p", "p", "h1", "h2", "ul li", "blockquote", "pre", "table tr td", "div")
OTHER_BLOCKS = ("p", "ul li a", "ul li", "a", "span", "h3", "div", "")

TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # words of the open tags, outermost first
    link_share: float = 0.0


@lru_cache(1 << 16)
def _marks(name: str, attributes: str) -> tuple[str, ...]:
    return (name, *(w for value in NAMES.findall(attributes) for w in WORDS.findall(value.lower())))


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page, with references decoded and white space as one
    space.  Unclosed, misnested and cut-off markup is accepted."""
    page, out, parts, open_tags = page or "", [], [], []
    linked = total = at = 0

    def add(text: str) -> None:
        nonlocal linked, total
        if text:
            parts.append(html.unescape(text) if "&" in text else text)
            total += len(text)
            if any(name == "a" for name, _ in open_tags):
                linked += len(text)

    def end_block() -> None:
        nonlocal linked, total
        if parts and (text := " ".join("".join(parts).split())):
            out.append(Block(text, tuple(m for _, marks in open_tags for m in marks), linked / total))
        parts.clear()
        linked = total = 0

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if tag[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in VOID:
            if name in REPEATED and any(n == name for n, _ in open_tags[-3:]):
                while open_tags.pop()[0] != name:
                    pass
            open_tags.append((name, _marks(name, tag[4])))
    add(page[at:])
    end_block()
    return out


@lru_cache(1 << 16)
def _slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % PATH_SLOTS


def vectors(page: list[Block]) -> np.ndarray:
    """A row of inputs for each block."""
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(out, page):
        row[[_slot(word) for word in block.path]] = 1
    words = find_words(*text_buffers(pa.array([b.text for b in page], pa.large_string())))
    owner = np.repeat(np.arange(len(page)), words.counts)
    slots = (words.hashes(lower=True) % np.uint64(WORD_SLOTS)).astype(np.int64)
    counts = np.bincount(owner * WORD_SLOTS + slots, minlength=len(page) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, PATH_SLOTS:-NUMBERS] = counts / np.maximum(words.counts, 1)[:, None]
    out[:, -3] = np.log1p(words.counts) / 5
    out[:, -2] = [b.link_share for b in page]
    out[:, -1] = [b.text[-1] in ".!?:" for b in page]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one output; inputs are (blocks, pages, INPUTS)."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5) -> BlockLabeller:
        draw = np.random.default_rng(seed)
        weights = {"out": draw.normal(0, 0.2, 2 * CELLS), "bias": np.zeros(1)}
        for way in "fb":
            weights[f"{way}x"] = draw.normal(0, 0.1, (INPUTS, 4 * CELLS))
            weights[f"{way}h"] = draw.normal(0, 0.2, (CELLS, 4 * CELLS))
            weights[f"{way}b"] = np.repeat([0.0, 1.0, 0.0, 0.0], CELLS)  # gates: in, forget, out, new
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        w = self.weights
        inputs = x @ w[f"{way}x"] + w[f"{way}b"]
        h = c = np.zeros((x.shape[1], CELLS), np.float32)
        states, trace = np.zeros((*x.shape[:2], CELLS), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + h @ w[f"{way}h"]
            i, f, o = (_sigmoid(gates[:, k * CELLS : (k + 1) * CELLS]) for k in range(3))
            g = np.tanh(gates[:, 3 * CELLS :])
            m, before = mask[t][:, None], (h, c)
            c = m * (f * c + i * g)
            h = m * o * np.tanh(c)
            states[t] = h
            trace.append((t, i, f, o, g, c, *before))
        return states, trace

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(way, x, mask)[0] for way in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, grads = self.weights, {}
        read = {way: self._read(way, x, mask) for way in "fb"}
        both = np.concatenate([read[way][0] for way in "fb"], axis=2)
        error = (_sigmoid(both @ w["out"] + w["bias"]) - labels) * mask / mask.sum()
        grads["out"], grads["bias"] = np.tensordot(error, both, 2), error.sum(keepdims=True).reshape(1)
        for k, way in enumerate("fb"):
            above = error[:, :, None] * w["out"][k * CELLS : (k + 1) * CELLS]
            gates = np.zeros((*x.shape[:2], 4 * CELLS), np.float32)
            recurrent = np.zeros_like(w[f"{way}h"])
            dh = dc = np.zeros((x.shape[1], CELLS), np.float32)
            for t, i, f, o, g, c, h_before, c_before in reversed(read[way][1]):
                m, squashed = mask[t][:, None], np.tanh(c)
                dh = (dh + above[t]) * m
                dc = (dc + dh * o * (1 - squashed**2)) * m
                gates[t] = np.concatenate(
                    [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                recurrent += h_before.T @ gates[t]
                dh, dc = gates[t] @ w[f"{way}h"].T, dc * f
            grads[f"{way}h"], grads[f"{way}b"] = recurrent, gates.sum(axis=(0, 1))
            grads[f"{way}x"] = np.tensordot(x, gates, ((0, 1), (0, 1)))
        return grads

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> None:
        """Adam steps over some pages' inputs and labels."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            some = [pages[i] for i in draw.integers(0, len(pages), PAGES_PER_STEP)]
            x, mask = stacked([p[0] for p in some])
            labels = np.zeros(mask.shape, np.float32)
            for i, (_, own) in enumerate(some):
                labels[: len(own), i] = own
            for k, g in self.gradients(x, mask, labels).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= (0.02 * (1 - step / STEPS) + 0.001) * change.astype(np.float32)


def stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, filled up to the longest, and which blocks are real."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        mask[: len(page), i] = 1
    return x, mask


def marked_article(page: list[Block]) -> np.ndarray | None:
    """Labels from a page's own marks; None if it has none."""
    others = {m for marks in OTHER_MARKS for m in marks.split()} - {"div", "section", "ol", "ul"}
    labels = [bool({"article", "main"} & set(b.path)) and not others & set(b.path) for b in page]
    return np.array(labels) if any(labels) else None


def relaid(page: list[Block], labels: np.ndarray, draw: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The blocks of a page in a layout drawn at random: article marks around the
    article, other marks around groups of other blocks, before, after and inside it."""
    pick = lambda choices: choices[draw.integers(len(choices))]
    own, others = [b for b, x in zip(page, labels) if x], [b for b, x in zip(page, labels) if not x]
    around, article = ("html", "body", *pick(("", "div", "div wrapper", "div page")).split()), pick(ARTICLE_MARKS).split()
    out: list[tuple[Block, bool]] = []

    def group(within: tuple[str, ...]) -> None:
        marks, inner = pick(OTHER_MARKS).split(), pick(OTHER_BLOCKS).split()
        for _ in range(draw.integers(1, 5)):
            source = pick(others) if others and draw.random() < 0.6 else pick(own)
            out.append((Block(source.text, (*within, *marks, *inner), float("a" in inner)), False))

    for _ in range(draw.integers(0, 4)):
        group(around)
    for block in own:
        out.append((Block(block.text, (*around, *article, *pick(ARTICLE_BLOCKS).split()), 0.0), True))
        if draw.random() < 0.1:
            group((*around, *article))
    for _ in range(draw.integers(0, 4)):
        group(around)
    return [b for b, _ in out], [x for _, x in out]


def train_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller:
    """A network trained on about ``LEARNING_PAGES`` pages, drawn by a hash of their
    content, each as it is and in two other layouts.  Of a longer page, a stretch of
    ``MOST_LEARNING_BLOCKS`` blocks from anywhere serves for training.  Pages without marks teach with
    their longer half of blocks as the article, in other layouts only."""
    rows = pages.select(F.col(html_col).alias("html")).where("html is not null")
    share = LEARNING_PAGES / max(rows.count(), LEARNING_PAGES)
    drawn = rows.where(F.shiftrightunsigned(F.xxhash64("html"), 11) / F.lit(2.0**53) < share)

    def run(batches):
        for batch in batches:
            for page in batch.column(0).to_pylist():
                found = blocks(page)
                if not found:
                    continue
                draw = np.random.default_rng(zlib.crc32(page.encode("utf-8", "replace")))
                labels, lessons = marked_article(found), []
                if labels is not None:
                    lessons.append((found, labels))
                else:
                    labels = np.array([len(b.text) for b in found]) >= np.median([len(b.text) for b in found])
                lessons += [relaid(found, labels, draw) for _ in range(2)]
                for some, own in lessons:
                    at = draw.integers(0, max(0, len(some) - MOST_LEARNING_BLOCKS), endpoint=True)
                    x = vectors(some[at : at + MOST_LEARNING_BLOCKS]).astype(np.float16)
                    own = np.array(own[at : at + MOST_LEARNING_BLOCKS], np.uint8)
                    yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in (x, own)], ["inputs", "labels"])

    lessons = sorted((bytes(r[0]), bytes(r[1])) for r in drawn.mapInArrow(run, "inputs binary, labels binary").collect())
    model = BlockLabeller.new()
    if lessons:
        model.train([(np.frombuffer(x, np.float16).reshape(-1, INPUTS), np.frombuffer(y, np.uint8)) for x, y in lessons])
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> Iterator[str]:
    """The blocks of each page that belong to its article, joined by empty lines."""
    found = [blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    at = 0
    while at < len(order):  # pages of similar length go together
        end = at + 1
        while end < len(order) and (end - at) * len(found[order[end]]) < 1 << 13:
            end += 1
        x, mask = stacked([vectors(found[i]) for i in order[at:end]])
        for i, likely in zip(order[at:end], model.probabilities(x, mask).T):
            texts[i] = "\n\n".join(b.text for b, p in zip(found[i], likely) if p >= 0.5)
        at = end
    yield from texts


def extract_main_text(
    pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(id, url, text)`` for every row of ``pages``; the text is empty where a page
    is null or has no article."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    chosen = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = pa.array(main_texts(part.column(2).to_pylist(), shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["id", "url", "text"])

    kinds = [chosen.schema[c].dataType.simpleString() for c in ("id", "url")]
    return chosen.mapInArrow(run, f"id {kinds[0]}, url {kinds[1]}, text string").withColumnsRenamed({"id": id_col, "url": url_col})
