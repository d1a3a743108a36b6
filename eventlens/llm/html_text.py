"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads the blocks of a whole page, each as hashed vectors of its tag path and
of its words, and says of every block whether it belongs to the article. Both directions see the
rest of the page, so a block is judged by its surroundings too. The network is small, written in
NumPy, and trained in a few seconds on page layouts that are drawn from the rules below.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.html_blocks import Block, read_blocks
from eventlens.llm.words import find_words

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 160, 32, 16
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 3
PAGES_AT_ONCE = 128

#: Paths of the parts of a page that hold its article, and of all others.
ARTICLE = ["article", "main", "main article", "div .content article", "div .post div .entry .content", "div .article .body",
           "section .story", "div .main .content", "article div .text", "main section", "div .post .body", "article section"]
OTHER = {
    "top": ["header", "nav", "nav ul li", "header nav ul li", "div .header", "div .menu ul li", "div .navbar", "ul .menu li",
            "div .breadcrumb", "div .top .bar", "div .logo", "nav div"],
    "side": ["aside", "aside ul li", "div .sidebar", "div .widget", "div .related ul li", "section .sidebar div", "div .ad",
             "div .ads", "div .advert", "div .advertisement", "div .sponsored", "div .promo", "div .banner", "div .cookie",
             "div .cookie .notice", "div .notice", "div .consent", "div .newsletter form", "form", "form div", "div .share",
             "div .social", "div .subscribe", "div .popup", "div .modal", "div .alert", "div .search form"],
    "end": ["footer", "footer ul li", "div .footer", "div .copyright", "div .comments", "section .comments",
            "div .comments div .comment", "ol .comment .list li", "div .comment", "div .reply form", "footer div", "footer nav ul li",
            "div .disqus", "div .responses"],
}
LEAVES = ["p", "p", "p", "h1", "h2", "h3", "ul li", "blockquote", "pre", "div", "table tr td", "figure figcaption", ""]
#: Words that mark blocks outside articles.
CUES = "cookies accept subscribe sponsored advertisement login copyright reserved menu reply comment share newsletter search".split()


@lru_cache(maxsize=50_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({zlib.crc32(name.encode()) % PATH_SIZE for name in path if name not in ("html", "body")})


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row per block: hashed tags and names of its path, hashed words, length and links."""
    out = np.zeros((len(blocks), INPUT_SIZE), np.float32)
    if not blocks:
        return out
    for row, block in zip(out, blocks):
        row[list(_path_slots(block.path))] = 1
    found = find_words(pa.array([b.text for b in blocks], pa.large_string()))
    at = np.repeat(np.arange(len(blocks)), found.counts)
    slot = (found.hashes(lower=True) % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(at * WORD_SIZE + slot, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-3] = words / np.maximum(found.counts, 1)[:, None]
    out[:, -3] = np.log1p(found.counts) / 8
    out[:, -2] = [b.linked for b in blocks]
    out[:, -1] = [b.text[-1:] in ".!?" for b in blocks]
    return out


@lru_cache(maxsize=1)
def _invented_words() -> np.ndarray:
    letters = np.random.default_rng(1).integers(97, 123, (2000, 7), dtype=np.uint8)
    return np.array([bytes(row[:2 + i % 6]).decode() for i, row in enumerate(letters)], object)


def draw_page(rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """Blocks of an invented page, and which of them are its article."""
    blocks, labels, invented = [], [], _invented_words()
    outer = [(), ("div", ".wrapper"), ("div", ".container"), ("div", "#page")][rng.integers(4)]

    def add(path: str, article: bool, count: int, longest: int) -> None:
        place = tuple(path.split())
        for i in range(count):
            leaf = tuple(LEAVES[rng.integers(len(LEAVES))].split()) if article or rng.random() < 0.6 else ()
            if article and i == 0 and rng.random() < 0.7:
                leaf = ("h1",)
            length = int(np.exp(rng.uniform(0, np.log(longest))))
            words = list(invented[rng.integers(0, len(invented), min(length, 30))])
            if not article and rng.random() < 0.3:
                words[0] = CUES[rng.integers(len(CUES))]
            text = " ".join(words * (1 + length // 30)) + ("." if rng.random() < (0.8 if article else 0.4) else "")
            linked = rng.random() < (0.02 if article else 0.5)
            blocks.append(Block(outer + place + leaf, text, float(linked)))
            labels.append(article)

    article = ARTICLE[rng.integers(len(ARTICLE))]
    around = re.match(r"\w+( \.\w+)*", article)[0]

    def others(kind: str) -> None:
        for _ in range(rng.integers(0, 4)):
            inside = f"{around} " if rng.random() < 0.4 else ""  # the article's surroundings hold more
            add(inside + OTHER[kind][rng.integers(len(OTHER[kind]))], False, rng.integers(1, 6), 40)

    if rng.random() < 0.8:
        blocks.append(Block(("head", "title"), "title", 0.0))
        labels.append(False)
    others("top")
    others("side")
    add(article, True, rng.integers(1, 9), 400)
    if rng.random() < 0.3:  # something else in the middle of the article
        add(f"{article} {OTHER['side'][rng.integers(len(OTHER['side']))]}", False, 1, 20)
        add(article, True, rng.integers(1, 5), 400)
    others("side")
    others("end")
    return blocks, np.array(labels, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{name}{d}": value for d in "fb" for name, value in (
            ("x", scale(INPUT_SIZE, 4 * HIDDEN_SIZE)), ("h", scale(HIDDEN_SIZE, 4 * HIDDEN_SIZE)),
            ("b", np.repeat(np.float32([0, 1, 0, 0]), HIDDEN_SIZE)))}
        self.weights |= {"out": scale(2 * HIDDEN_SIZE, 1)[:, 0], "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each block; ``x`` is steps by pages by features."""
        w = {k[0]: self.weights[k] for k in (f"x{side}", f"h{side}", f"b{side}")}
        drive = x @ w["x"] + w["b"]
        h = c = np.zeros((x.shape[1], HIDDEN_SIZE), np.float32)
        states, tape = np.zeros((*x.shape[:2], HIDDEN_SIZE), np.float32), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = drive[t] + h @ w["h"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN_SIZE]), 3, axis=1)
            g, live = np.tanh(gates[:, 3 * HIDDEN_SIZE:]), mask[t][:, None]
            new = (f * c + i * g) * live
            squashed = np.tanh(new)
            tape.append((t, h, c, i, f, o, g, squashed, live))
            h, c = o * squashed * live, new
            states[t] = h
        return states, tape

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-odds that each block belongs to the article."""
        both = np.concatenate([self._read(x, mask, side)[0] for side in "fb"], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by going back over both readings."""
        read = {side: self._read(x, mask, side) for side in "fb"}
        both = np.concatenate([read[side][0] for side in "fb"], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels) * mask / mask.sum()
        out = {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True)[0]}
        for n, side in enumerate("fb"):
            recurrent = self.weights[f"h{side}"]
            back = error[:, :, None] * self.weights["out"][n * HIDDEN_SIZE:(n + 1) * HIDDEN_SIZE]
            drives, down = np.zeros((*x.shape[:2], 4 * HIDDEN_SIZE), np.float32), np.zeros_like(recurrent)
            dh = dc = np.zeros((x.shape[1], HIDDEN_SIZE), np.float32)
            for t, h, c, i, f, o, g, squashed, live in reversed(read[side][1]):
                dh = (dh + back[t]) * live
                dc = (dc + dh * o * (1 - squashed ** 2)) * live
                d = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
                drives[t] = d
                down += h.T @ d
                dh, dc = d @ recurrent.T, dc * f
            out |= {f"h{side}": down, f"b{side}": drives.sum(axis=(0, 1)),
                    f"x{side}": np.einsum("tpi,tpg->ig", x, drives, optimize=True)}
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array of steps by pages, and where it holds blocks."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), *pages[0].shape[1:]), np.float32), np.zeros((steps, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


def train_labeller(pages: int = 1000, rounds: int = 250, batch: int = 48, rate: float = 0.01, seed: int = 0) -> BlockLabeller:
    """Fit a labeller on invented pages with Adam; the same arguments give the same network."""
    rng, model = np.random.default_rng(seed), BlockLabeller(seed)
    drawn = [draw_page(rng) for _ in range(pages)]
    features, labels = [block_features(b) for b, _ in drawn], [l for _, l in drawn]
    by_length = np.argsort([len(l) for l in labels], kind="stable")
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for n in range(1, rounds + 1):
        chosen = by_length[(start := rng.integers(0, pages - batch)):start + batch]  # little padding
        x, mask = _padded([features[i] for i in chosen])
        for k, g in model.gradients(x, mask, _padded([labels[i] for i in chosen])[0]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            step = rate * (1 - n / rounds) + 1e-4
            model.weights[k] -= step * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)
    return model


def article_texts(pages: list[str], model: BlockLabeller) -> list[str]:
    """The blocks of each page's article, joined by line feeds."""
    blocks = [read_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        # Pages of similar length go together; long ones fewer at a time.
        some, steps = [order.pop()], 0
        steps = len(blocks[some[0]])
        while order and len(some) < PAGES_AT_ONCE and (len(some) + 1) * steps < 20_000 and 2 * len(blocks[order[-1]]) >= steps:
            some.append(order.pop())
        scores = model.scores(*_padded([block_features(blocks[i]) for i in some]))
        for n, i in enumerate(some):
            texts[i] = "\n".join(b.text for b, s in zip(blocks[i], scores[:, n]) if s > 0)
    return texts


def extract_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """``pages`` (page_id, url, html) with their main ``text`` instead of the html, and ``n_chars``.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows stay.
    """
    labeller = model or train_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE * 4):
                part = batch.slice(start, PAGES_AT_ONCE * 4)
                texts = article_texts([h or "" for h in part.column("html").to_pylist()], labeller)
                yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"),
                                                  "text": pa.array(texts, pa.string()), "n_chars": [len(t) for t in texts]})

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
