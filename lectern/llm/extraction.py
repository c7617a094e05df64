"""Main text of web pages, by a recurrent network over the page's blocks.

A page is read as the sequence of its text blocks. Each block is a vector of
hashed tag-path names and hashed words, and a bidirectional LSTM labels all
blocks with the whole page as context. Training needs no hand labels: pages
whose markup names its parts supply them, and copies of those pages with
renamed containers and with foreign menus, notices or comments put in teach
the network what such pages lack. Training reads a bounded sample of pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import LETTERS_AND_DIGITS, words_of
from lectern.sources.tables import read_table

#: Elements whose text runs on with the text around them; every other element starts and ends a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = set("head script style template noscript title svg iframe object textarea select button".split())
#: Elements that can stand in a head. Any other one, or text, ends a head that has no end tag.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
#: Names in tags, classes and ids that tell what a part of a page is. Training labels follow the innermost of them.
CONTENT = "article main content post entry story body text".split()
FURNITURE = (
    "nav menu header footer aside sidebar widget breadcrumb pagination ad ads advert advertisement promo sponsor banner cookie consent notice "
    "alert popup modal newsletter subscribe signup form login search share social related comment comments reply respond disqus copyright legal toolbar"
).split()

PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 64, 16
#: Elements without a needed end tag, and what they stand in.
HOLDERS = {"li": ("ul", "ol"), "td": ("table",), "th": ("table",), "tr": ("table",), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}
SAMPLE_PAGES = 300
#: Blocks of a page that training looks at.
SAMPLE_BLOCKS = 60


class _Blocks(HTMLParser):
    """Collects (names on the path, text) of every block that has text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.silent = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((" ".join(names for tag, names in self.open if tag not in INLINE), text))
        self.parts.clear()

    def in_head(self) -> bool:
        """Whether the innermost open element is the head."""
        return bool(self.open) and self.open[-1][0] == "head"

    def ends_last(self, tag: str) -> bool:
        """Whether this start tag ends an open element of its kind, which needs no end tag. One outside a nested list or table stays open."""
        if tag == "p":
            return any(t == "p" for t, _ in self.open[-3:])
        around = (t for t, _ in reversed(self.open) if t == tag or t in HOLDERS.get(tag, ()))
        return tag in HOLDERS and next(around, None) == tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.in_head():
            self.handle_endtag("head")
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            if self.ends_last(tag):
                self.close(tag)
        if tag not in VOID:
            names = re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, " ".join([tag, *names])))
            self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            self.close(tag)

    def close(self, tag: str | None = None) -> None:
        """Close the innermost such element with all inside it; without a tag, end the page."""
        if tag is None:
            super().close()
            self.end_block()
            return
        while self.open:
            last, _ = self.open.pop()
            self.silent -= last in SILENT
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.silent:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The path names and text of each block, in page order. Text has references decoded and single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


@lru_cache(maxsize=100_000)
def _path_slots(path: str) -> tuple[int, ...]:
    return tuple(crc32(name.encode()) % PATH_SLOTS for name in path.split())


def block_vectors(blocks: list[tuple[str, str]]) -> np.ndarray:
    """One row a block: which path names it has, the share of its words in each slot, its length, and a constant."""
    words = words_of(pa.array([text for _, text in blocks], pa.string()), LETTERS_AND_DIGITS)
    n = len(blocks)
    counts = np.bincount(words.row * WORD_SLOTS + (words.hash % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS)
    total = counts.sum(axis=1, keepdims=True)
    paths = np.zeros((n, PATH_SLOTS), dtype=np.float32)
    for row, (path, _) in enumerate(blocks):
        paths[row, list(_path_slots(path))] = 1
    return np.hstack([paths, counts / np.maximum(total, 1), np.log1p(total) / 4, np.ones((n, 1))]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(z: np.ndarray, u: np.ndarray, training: bool = True) -> tuple[np.ndarray, list]:
    """Hidden states (time, page, unit) from gate inputs, and in training what the backward pass needs."""
    h = c = np.zeros((z.shape[1], HIDDEN), dtype=np.float32)
    states, kept = np.empty((*z.shape[:2], HIDDEN), dtype=np.float32), []
    for t, x in enumerate(z):
        a = x + h @ u
        gates, g = _sigmoid(a[:, : 3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        if training:
            kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = states[t] = o * np.tanh(c)
    return states, kept


def _lstm_back(grad: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights."""
    dz, du = np.empty((*grad.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(u)
    dh = dc = 0
    for t in range(len(kept) - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        squashed = np.tanh(f * c + i * g)
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz[t] = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return dz, du


@dataclass
class BlockLabeller:
    """Weights of the two directions (input, recurrent) and of the output."""

    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> BlockLabeller:
        size = PATH_SLOTS + WORD_SLOTS + 2
        inputs = [rng.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in inputs:
            w[-1, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        return cls(inputs, [rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)], np.zeros(2 * HIDDEN + 1, dtype=np.float32))

    def _places(self, lengths: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(time, page) of every block, read forwards and backwards."""
        page = np.repeat(np.arange(len(lengths)), lengths)
        ahead = np.concatenate([np.arange(n) for n in lengths])
        return [(ahead, page), (np.repeat(lengths, lengths) - 1 - ahead, page)]

    def forward(self, x: np.ndarray, lengths: list[int], training: bool = True) -> tuple[np.ndarray, np.ndarray, list]:
        """Probability of each block, the states behind it, and what the backward pass needs."""
        states, kept = [], []
        for (time, page), w, u in zip(self._places(lengths), self.inputs, self.recurrent, strict=True):
            z = np.zeros((max(lengths), len(lengths), 4 * HIDDEN), dtype=np.float32)
            z[time, page] = x @ w
            h, k = _lstm(z, u, training)
            states.append(h[time, page])
            kept.append(k)
        both = np.hstack([*states, np.ones((len(x), 1), dtype=np.float32)])
        return _sigmoid(both @ self.output), both, kept

    def gradients(self, x: np.ndarray, lengths: list[int], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over labelled blocks; NaN marks blocks without a label."""
        p, both, kept = self.forward(x, lengths)
        error = np.where(np.isnan(labels), 0, p - labels).astype(np.float32) / max(1, (~np.isnan(labels)).sum())
        out: list[np.ndarray] = []
        for side, ((time, page), u) in enumerate(zip(self._places(lengths), self.recurrent, strict=True)):
            grad = np.zeros((max(lengths), len(lengths), HIDDEN), dtype=np.float32)
            grad[time, page] = error[:, None] * self.output[side * HIDDEN : (side + 1) * HIDDEN]
            dz, du = _lstm_back(grad, kept[side], u)
            out += [x.T @ dz[time, page], du]
        return [*out, both.T @ error]

    def label(self, pages: list[list[tuple[str, str]]], together: int = 20_000) -> list[np.ndarray]:
        """For every page, which of its blocks are main text.

        Pages of similar length run together, as long as they take at most
        ``together`` blocks when filled up to the longest; a longer page runs alone.
        """
        out = [np.zeros(0, dtype=bool)] * len(pages)
        left = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while left:
            fit = max(1, together // len(pages[left[-1]]))
            some, left = left[-fit:], left[:-fit]
            lengths = [len(pages[i]) for i in some]
            p, *_ = self.forward(block_vectors([b for i in some for b in pages[i]]), lengths, training=False)
            for i, own in zip(some, np.split(p >= 0.5, np.cumsum(lengths)[:-1]), strict=True):
                out[i] = own
        return out


def markup_label(path: str) -> float:
    """1 for main text and 0 for the rest, by the innermost name that tells; NaN where none does."""
    for name in reversed(path.split()):
        if name in FURNITURE:
            return 0.0
        if name in CONTENT and name != "body":
            return 1.0
    return np.nan


def _varied(blocks: list[tuple[str, str]], texts: list[str], rng: np.random.Generator) -> list[tuple[str, str]]:
    """The page under another container name, with foreign furniture put in."""
    name = f"{rng.choice(['div', 'section', 'main', 'article'])} {rng.choice(CONTENT[:-2])}"
    out = [(re.sub(r"\barticle\b", name, path), text) for path, text in blocks]
    for _ in range(rng.integers(0, 5)):
        at = int(rng.integers(0, len(out) + 1))
        around = out[at - 1][0].split(" p")[0] if at and rng.random() < 0.5 else "html body"
        kind = f"{rng.choice(['div', 'section', 'ul', 'aside'])} {rng.choice(FURNITURE)}"
        inner = str(rng.choice(["", " p", " div", " li", " h"]))
        out[at:at] = [(f"{around} {kind}{inner}", texts[rng.integers(len(texts))]) for _ in range(rng.integers(1, 6))]
    return out


def train_labeller(pages: list[str], steps: int = 150, seed: int = 1) -> BlockLabeller:
    """Fit the network to the pages' own markup and to varied copies, with Adam."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller.untrained(rng)
    known = [b[:SAMPLE_BLOCKS] for b in map(page_blocks, pages) if b]
    texts = [text for blocks in known for _, text in blocks]
    weights = [model.inputs[0], model.recurrent[0], model.inputs[1], model.recurrent[1], model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if known else 1):
        batch = [known[i] if rng.random() < 0.3 else _varied(known[i], texts, rng) for i in rng.integers(0, len(known), 24)]
        labels = np.array([markup_label(path) for blocks in batch for path, _ in blocks])
        for w, g, m, v in zip(weights, model.gradients(block_vectors([b for p in batch for b in p]), [len(p) for p in batch], labels), mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url and text of every page: its main blocks, one a line. Null and empty pages have an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                b = batch.slice(at, 256)
                blocks = [page_blocks(html.as_py()) for html in b.column("html")]
                texts = ["\n".join(text for (_, text), keep in zip(page, main, strict=True) if keep) for page, main in zip(blocks, model.label(blocks), strict=True)]
                yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, source_dir, "pages")
    drawn = pages.where(F.length("html") < 100_000).select(F.xxhash64("page_id", "html").alias("draw"), "html")
    picked = drawn.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES)  # numbers only, then these pages alone
    sample = sorted(drawn.join(F.broadcast(picked), "draw").dropDuplicates(["draw"]).collect())
    return extract_text(pages, train_labeller([r.html for r in sample])).withColumn("n_chars", F.length("text").cast("long"))
