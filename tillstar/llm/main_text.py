"""Main text of web pages, by a recurrent labeller over their text blocks.

A page is cut into leaf blocks: stretches of text between tags that start a new
line. Each block is described by its path of tags with their class and id names,
by its words (both hashed into short vectors), and by a few figures such as its
length and share of link text. A bidirectional LSTM reads the blocks of a page in
order, forwards and backwards, so that each is labelled with the whole page in
view. It is written in numpy, and trained on generated pages whose blocks are
known to be article text or not.

Scripts, styles, templates, drawings, titles and comments in the markup carry no
text. Nothing else that may stand in a page head has any, so a head needs no end
tag: the first text or other tag belongs to the body.
Character references are decoded, white space in a block becomes one space, and
the chosen blocks are joined in page order by newlines.

Cases: NULL, empty and textless pages give an empty text; broken nesting is
repaired like in a browser for paragraphs and list items; repeated rows give the
same text; an empty table gives no rows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from itertools import islice
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tillstar.llm.words import find_words, map_rows, to_bytes

#: Quotes count only after an equals sign, as in a browser.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+"
#: Tags that end a drawing that was left open, as in a browser.
_NOT_DRAWN = ("b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|"
              "nobr|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var")
_TAG = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(script|style|template|noscript|noframes|textarea|title)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(svg)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>(?:[^<]++|<foreignobject(?=[\s>]).*?</foreignobject\s*>|<)*?"
    rf"(?:</svg\s*>|(?=</?(?:{_NOT_DRAWN})[\s/>])|\Z))"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open tag of their own kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Most blocks, padding included, of pages that are labelled together.
BATCH_BLOCKS = 1 << 14
PATH_SIZE, WORD_SIZE, FIGURES, HIDDEN = 64, 32, 6, 16
INPUTS = PATH_SIZE + WORD_SIZE + FIGURES


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_chars: int


def find_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    place = links = in_link = 0

    def close() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(n for _, names in stack for n in names), text, links))
        parts.clear()
        links = 0

    page = html or ""
    for m in _TAG.finditer(page):
        if place < m.start():
            parts.append(page[place:m.start()])
            links += in_link * (m.start() - place)
        place = m.end()
        name = (m[4] or "").lower()
        if not name:
            if m[1] or m[2]:
                close()
            continue
        if name in INLINE:
            if name == "a":
                in_link = int(not m[3])
            elif name in ("br", "img"):
                parts.append(" ")
            continue
        close()
        in_link = 0
        if m[3] or name in SELF_CLOSING:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if not m[3] and stack[i][0] not in SELF_CLOSING:
                    break  # a paragraph ends only one that it follows directly
        if not m[3] and name not in EMPTY and name != "head":
            named = [part.lower() for found in _NAMED.findall(m[5])
                     for part in _NAME_PART.findall("".join(found))]
            stack.append((name, (f"<{name}>", *named)))
    parts.append(page[place:])
    close()
    return blocks


@lru_cache(maxsize=50_000)
def _slot(name: str) -> int:
    return xxhash.xxh3_64_intdigest(name) % PATH_SIZE


def features(blocks: list[Block]) -> np.ndarray:
    """One row of input values per block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    raws = [to_bytes(block.text) for block in blocks]
    ends = np.cumsum([len(raw) + 1 for raw in raws])
    starts, _, words = find_words(b"\n".join(raws))
    owner = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(owner, minlength=len(blocks))
    np.add.at(rows, (owner, PATH_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)), 1)
    rows[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] /= np.maximum(counts, 1)[:, None]
    for i, block in enumerate(blocks):
        for name in block.path:
            rows[i, _slot(name)] = 1
        size = len(block.text)
        rows[i, -FIGURES:] = (np.log1p(size) / 8, min(1.0, block.link_chars / size),
                              np.log1p(counts[i]) / 6, block.text[-1] in ".!?:\"'”»…",
                              i / len(blocks), len(block.path) / 16)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Two LSTMs, forwards and backwards, with one output per block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        for side in "fb":
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN:2 * HIDDEN] = 1  # remember at first
            self.weights |= {f"{side}_in": draw(INPUTS, 4 * HIDDEN),
                             f"{side}_state": draw(HIDDEN, 4 * HIDDEN), f"{side}_bias": bias}

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of (page, block, values); padding leaves the state as it is."""
        w = self.weights
        inner = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        steps = []
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            gates = inner[:, t] + h @ w[f"{side}_state"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            on = mask[:, t, None]
            new = f * c + i * g
            top = np.tanh(new)
            if learning:
                steps.append((t, h, c, i, f, o, g, top, on))
            c = np.where(on, new, c)
            h = np.where(on, o * top, h)
            states[:, t] = h
        return states, steps

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of article text per page and block."""
        states = np.concatenate([self._read(side, x, mask)[0] for side in "fb"], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["out_bias"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict:
        read = {side: self._read(side, x, mask, learning=True) for side in "fb"}
        states = np.concatenate([read[side][0] for side in "fb"], axis=2)
        w = self.weights
        error = (_sigmoid(states @ w["out"] + w["out_bias"])[:, :, 0] - wanted) * mask / mask.sum()
        grads = {"out": np.einsum("ptk,pt->k", states, error)[:, None],
                 "out_bias": error.sum(keepdims=True)[0]}
        for k, side in enumerate("fb"):
            above = error[:, :, None] * w["out"][k * HIDDEN:(k + 1) * HIDDEN, 0]
            inner = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            by_state = np.zeros_like(w[f"{side}_state"])
            for t, h, c, i, f, o, g, top, on in reversed(read[side][1]):
                dh = dh + above[:, t]
                down = np.where(on, dh, 0)
                cell = np.where(on, dc + down * o * (1 - top * top), 0)
                gate = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f),
                                       down * top * o * (1 - o), cell * i * (1 - g * g)], axis=1)
                inner[:, t] = gate
                by_state += h.T @ gate
                dh = np.where(on, 0, dh) + gate @ w[f"{side}_state"].T
                dc = np.where(on, cell * f, dc)
            grads |= {f"{side}_state": by_state, f"{side}_bias": inner.sum((0, 1)),
                      f"{side}_in": np.einsum("pti,ptg->ig", x, inner, optimize=True)}
        return grads

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6,
              rate: float = 0.01, batch: int = 32) -> None:
        """Fit the weights to pages of (features, labels) with Adam."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            for at in range(0, len(pages), batch):
                x, mask = padded([p[0] for p in pages[at:at + batch]])
                wanted = padded([p[1][:, None] for p in pages[at:at + batch]])[0][:, :, 0]
                step += 1
                for k, grad in self.gradients(x, mask, wanted).items():
                    mean[k] += 0.1 * (grad - mean[k])
                    square[k] += 0.01 * (grad * grad - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), max(map(len, rows)), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, one in enumerate(rows):
        x[i, :len(one)] = one
        mask[i, :len(one)] = True
    return x, mask


#: Containers of article text and of everything else, as tag and names.
ARTICLE = ("article", "main", "div content", "div article-body", "div post", "div entry-content",
           "div story", "section article", "div main", "div text", "main article")
OTHER = {
    "menu": ("nav", "div menu", "ul nav", "div navbar", "div breadcrumbs", "div toc", "div pagination"),
    "top": ("header", "div header", "div masthead", "div topbar", "div banner"),
    "side": ("aside", "div sidebar", "div widget", "div related", "section related-posts",
             "div recommended", "div trending", "div tags", "div author-bio"),
    "notice": ("div cookie-notice", "div consent", "div notice", "div alert", "div gdpr",
               "div popup", "div modal", "dialog", "div subscribe", "div newsletter", "div paywall"),
    "advert": ("div ad", "div ads", "div advert", "div advertisement", "div sponsored", "ins ad",
               "div promo", "section promotion"),
    "form": ("form", "form search", "div login", "div signup", "form contact"),
    "comments": ("div comments", "section comments", "ol comment-list", "div replies",
                 "div discussion", "div disqus", "section responses"),
    "bottom": ("footer", "div footer", "div copyright", "div legal", "div share", "div social"),
}


def training_page(rng: random.Random) -> tuple[str, list[int]]:
    """A generated page and, for each of its blocks, whether it is article text."""
    labels: list[int] = []
    words = lambda n: " ".join("".join(rng.choice("aeiounrstlmdkh") for _ in range(rng.randint(1, 9)))
                               for _ in range(n))

    def open_tag(kind: str) -> tuple[str, str]:
        tag, _, names = kind.partition(" ")
        if not names:
            names = rng.choice(["", "", "wrap", "c" + str(rng.randint(1, 99))])
        attribute = rng.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{names}">' if names else f"<{tag}>", f"</{tag}>"

    def other(kind: str) -> str:
        start, end = open_tag(rng.choice(OTHER[kind]))
        inner = []
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            labels.append(0)
            long = kind in ("comments", "notice", "advert", "side", "bottom") and rng.random() < 0.6
            text = words(rng.randint(6, 60) if long else rng.randint(1, 5)) + rng.choice(["", "."])
            tag = rng.choice(["p", "div", "li", "h3", "p"] if long else ["li", "div", "li", "p", "h4"])
            inner.append(f"<{tag}>" + (f'<a href="/x">{text}</a>' if not long else text) + f"</{tag}>")
        return start + "".join(inner) + end

    def article() -> str:
        start, end = open_tag(rng.choice(ARTICLE))
        inner = []
        if rng.random() < 0.8:
            labels.append(1)
            inner.append(f"<h1>{words(rng.randint(1, 12))}</h1>")
        for _ in range(rng.choice([0, 1, 2, 4, 8, 16]) or int(not inner)):
            if rng.random() < 0.05:
                inner.append(other(rng.choice(["advert", "side", "notice"])))
            labels.append(1)
            tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            text = words(rng.choice([1, 2, 3, 8, 20, 60, 120]))
            text = f'<b>{text}</b>' if rng.random() < 0.1 else text
            inner.append(f"<{tag}>{text}{rng.choice(['.', '.', '.', ''])}</{tag}>")
        if rng.random() < 0.1:
            inner.append(other("comments"))
        return start + "".join(inner) + end

    before = [k for k in ("top", "menu", "notice", "advert", "form", "side") if rng.random() < 0.45]
    after = [k for k in ("comments", "side", "form", "advert", "notice", "bottom") if rng.random() < 0.45]
    rng.shuffle(before)
    parts = [other(k) for k in before]
    parts.append(article())
    parts += [other(k) for k in after]
    return "<html><body>" + "".join(parts) + "</body></html>", labels


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1200, seed: int = 7) -> Labeller:
    """A labeller trained on ``pages`` generated pages; the same for the same arguments."""
    rng = random.Random(seed)
    examples = []
    for _ in range(pages):
        html, labels = training_page(rng)
        if labels:
            examples.append((features(find_blocks(html)), np.array(labels, np.float32)))
    labeller = Labeller(seed)
    labeller.train(examples)
    return labeller


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The main text of each page; pages of similar length are labelled together."""
    blocks = [find_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        # The longest page of a batch decides its size; a very long one is a batch of its own.
        size = next((n for n in range(min(64, len(order)), 1, -1) if n * len(blocks[order[n - 1]]) <= BATCH_BLOCKS), 1)
        some, order = order[:size], order[size:]
        scores = labeller.scores(*padded([features(blocks[i]) for i in some]))
        for i, row in zip(some, scores):
            texts[i] = "\n".join(b.text for b, score in zip(blocks[i], row) if score >= 0.5)
    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html", labeller: Labeller | None = None) -> DataFrame:
    """Per page: its id, address, main text and the text's number of characters."""
    labeller = labeller or trained_labeller()
    kind = pages.schema[id_col].dataType.simpleString()

    def extract(rows: Iterator[tuple]) -> Iterable[tuple]:
        while block := list(islice(rows, 256)):
            for (key, url, _), text in zip(block, main_texts([r[2] for r in block], labeller)):
                yield key, url, text, len(text)

    return map_rows(pages, [id_col, url_col, html_col],
                    f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long", extract)
