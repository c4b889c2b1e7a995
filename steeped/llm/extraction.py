"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page is a sequence of text blocks.  A bidirectional LSTM reads each block's
hashed tag path and words, so a block is judged by all of its page.  It learns
from pages whose markup says what is the article, and labels every block of
every page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.llm.samples import hashed_sample

#: Elements whose content is no text of the page, and what ends each.
HIDDEN = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style noscript template svg iframe select textarea title object".split()
}
TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)", re.I)
TAG_STOP = re.compile("[>\"']")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when a sibling of the same kind begins.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
MAIN = frozenset("article main .article .main .content .post .entry .story".split())
ASIDE = frozenset(
    "nav footer header aside form button label menu dialog .nav .navigation .menu .footer .header .sidebar .ad .ads .advert"
    " .advertisement .banner .promo .cookie .notice .comment .comments .respond .share .related .breadcrumb .form".split()
)

BINS, NUMBERS, WIDTH = 256, 3, 12
#: Blocks, with those that fill up shorter pages, that are read at once.
SIDE_BY_SIDE = 1 << 14


class Block(NamedTuple):
    text: str
    #: A bit for each bin that holds the name of an element or class around the block.
    around: int
    #: Whether the markup puts it in the article, and whether in a frame of the page.
    inside: bool
    outside: bool
    linked: int


class Markup(NamedTuple):
    start: int
    end: int
    closing: bool = False
    #: Empty for comments, declarations and elements without text.
    tag: str = ""
    attributes: str = ""


def page_markup(source: str) -> Iterator[Markup]:
    """The tags and other markup of a page in order, in one pass whatever the page looks like.

    A tag ends at the first ``>`` outside of quotes.  Once a quote is not
    closed, quotes no longer count.  Without another ``>``, the rest is text.
    """
    at, last, quotes = 0, source.rfind(">"), True
    while (start := source.find("<", at)) >= 0:
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = len(source) if end < 0 else end + 3
            yield Markup(start, at)
            continue
        if start > last:
            return
        found = TAG.match(source, start)
        if not found:
            at = source.find(">", start) + 1 if source[start + 1] in "/!?" else start + 1
            if at > start + 1:
                yield Markup(start, at)
            continue
        tag, stop = found[2].lower(), found.end() - 1
        if not found[1] and tag in HIDDEN:
            close = HIDDEN[tag].search(source, source.find(">", stop))
            at = close.end() if close else len(source)
            yield Markup(start, at)
            continue
        while quotes and (mark := TAG_STOP.search(source, stop + 1)) and mark[0] != ">":
            stop = source.find(mark[0], mark.end())
            quotes = stop >= 0
        end = source.find(">", stop + 1 if quotes else found.end())
        if end < 0:
            quotes, end = False, source.find(">", found.end())
        at = end + 1
        yield Markup(start, at, bool(found[1]), tag, source[found.end() : end])


class OpenElements:
    """The elements around the current place of a page; each step takes the same time at any depth."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, list[str]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.names: Counter[int] = Counter()
        self.around = self.inside = self.outside = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_ELEMENTS and self.blocks:
            top = self.blocks[-1]
            if self.stack[top][0] in (CLOSED_BY_NEXT.get(tag) or {"p"}):
                self._cut(top)
        found = NAMES.finditer(attributes)
        names = [tag, *(f".{x.lower()}" for m in found for x in re.findall("[A-Za-z]+", m[1] or m[2] or m[3] or ""))]
        self.places[tag].append(len(self.stack))
        if tag in BLOCK_ELEMENTS:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, names))
        for name in names:
            self.names[_bin(name)] += 1
            self.around |= 1 << _bin(name)
            self.inside += name in MAIN
            self.outside += name in ASIDE

    def close(self, tag: str) -> None:
        """Close the last such element; an inline one only if no block began in it."""
        places = self.places[tag]
        if places and (tag in BLOCK_ELEMENTS or not self.blocks or self.blocks[-1] < places[-1]):
            self._cut(places[-1])

    def _cut(self, place: int) -> None:
        while len(self.stack) > place:
            tag, names = self.stack.pop()
            self.places[tag].pop()
            if tag in BLOCK_ELEMENTS:
                self.blocks.pop()
            for name in names:
                self.names[_bin(name)] -= 1
                if not self.names[_bin(name)]:
                    self.around &= ~(1 << _bin(name))
                self.inside -= name in MAIN
                self.outside -= name in ASIDE


def page_blocks(source: str) -> list[Block]:
    """The text blocks of a page in order, each with what its elements and classes tell."""
    blocks: list[Block] = []
    parts: list[str] = []
    now = OpenElements()
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, now.around, now.inside > 0, now.outside > 0, linked))
        parts.clear()
        linked = 0

    for found in page_markup(source):
        if found.start > at:
            parts.append(source[at : found.start])
            if now.places["a"]:
                linked += found.start - at
        at = found.end
        if found.tag in BLOCK_ELEMENTS:
            flush()
        elif found.tag == "br":
            parts.append(" ")
        if found.closing:
            now.close(found.tag)
        elif found.tag and found.tag not in VOID:
            now.open(found.tag, found.attributes)
    parts.append(source[at:])
    flush()
    return blocks


def marked_as_main(blocks: list[Block]) -> list[bool]:
    """Labels to learn from: blocks inside the article by their markup, or long unlinked ones where none is marked."""
    if any(block.inside for block in blocks):
        return [block.inside and not block.outside for block in blocks]
    return [not x.outside and len(x.text) >= 80 and 2 * x.linked < len(x.text) for x in blocks]


@lru_cache(100_000)
def _bin(name: str) -> int:
    return crc32(name.encode()) % BINS


def block_features(blocks: list[Block]) -> np.ndarray:
    """Hashed path names, shares of hashed words, and length, links and sentence ends of each block."""
    x = np.zeros((len(blocks), 2 * BINS + NUMBERS), np.float32)
    for row, block in zip(x, blocks):
        row[:BINS] = np.unpackbits(np.frombuffer(block.around.to_bytes(BINS // 8, "little"), np.uint8), bitorder="little")
        words = block.text.lower().split()
        row[BINS : 2 * BINS] = np.bincount(list(map(_bin, words)), minlength=BINS) / len(words)
        row[2 * BINS :] = np.log1p(len(words)) / 5, min(block.linked / len(block.text), 1), block.text[-1] in ".!?"
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 2):
        rng = np.random.default_rng(seed)
        size = 2 * BINS + NUMBERS
        normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {"out": normal(2 * WIDTH), "bias": np.zeros(1, np.float32)}
        for side in "lr":
            self.weights |= {f"x{side}": normal(size, 4 * WIDTH), f"h{side}": normal(WIDTH, 4 * WIDTH)}
            self.weights[f"b{side}"] = np.repeat(np.array([0, 1, 0, 0], np.float32), WIDTH)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side by place, the places in reverse order, and which are real."""
        sizes = np.array([len(page) for page in pages])
        place = np.arange(sizes.max())[None, :]
        real = place < sizes[:, None]
        turned = np.where(real, sizes[:, None] - 1 - place, place)
        x = np.zeros((*real.shape, pages[0].shape[1]), np.float32)
        x[real] = np.concatenate(pages)
        return x, turned, real

    def _run(self, gates: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction and what its gradient needs."""
        h = c = np.zeros((len(gates), WIDTH), np.float32)
        states, steps = np.empty((*gates.shape[:2], WIDTH), np.float32), []
        for t in range(gates.shape[1]):
            z = gates[:, t] + h @ recurrent
            i, f, o = (_sigmoid(z[:, k * WIDTH : (k + 1) * WIDTH]) for k in range(3))
            g = np.tanh(z[:, 3 * WIDTH :])
            new = f * c + i * g
            steps.append((i, f, o, g, c, np.tanh(new), h))
            c = new
            h = states[:, t] = o * steps[-1][5]
        return states, steps

    def _back(self, slope: np.ndarray, steps: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the gates and of the recurrent weights from those of the hidden states."""
        gates, weights = np.empty((*slope.shape[:2], 4 * WIDTH), np.float32), np.zeros_like(recurrent)
        dh = dc = np.zeros((len(slope), WIDTH), np.float32)
        for t in range(slope.shape[1] - 1, -1, -1):
            i, f, o, g, c, tanh, h = steps[t]
            dh = dh + slope[:, t]
            dc = dc + dh * o * (1 - tanh**2)
            dz = [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)]
            gates[:, t] = np.concatenate(dz, axis=1)
            weights += h.T @ gates[:, t]
            dh, dc = gates[:, t] @ recurrent.T, dc * f
        return gates, weights

    def _forward(self, pages: list[np.ndarray]) -> tuple:
        x, turned, real = self._padded(pages)
        return x, turned, real, *self._read(x @ self.weights["xl"], x @ self.weights["xr"], turned)

    def _read(self, left: np.ndarray, right: np.ndarray, turned: np.ndarray) -> tuple:
        """Read weighted features from both ends of the pages."""
        w, rows = self.weights, np.arange(len(turned))[:, None]
        sides = {"l": self._run(left + w["bl"], w["hl"]), "r": self._run((right + w["br"])[rows, turned], w["hr"])}
        both = np.concatenate([sides["l"][0], sides["r"][0][rows, turned]], axis=2)
        return rows, sides, both, both @ w["out"] + w["bias"]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 150, rate: float = 0.02) -> BlockLabeller:
        pairs = [(x, y) for x, y in zip(pages, labels) if len(x)]
        rng, w = np.random.default_rng(4), self.weights
        moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in w.items()}
        for step in range(1, steps + 1 if pairs else 0):
            chosen = [pairs[i] for i in rng.integers(0, len(pairs), 24)]
            x, turned, real, rows, sides, both, z = self._forward([x for x, _ in chosen])
            goal = np.zeros(z.shape, np.float32)
            goal[real] = np.concatenate([y for _, y in chosen])
            dz = np.where(real, _sigmoid(z) - goal, 0).astype(np.float32) / real.sum()
            slopes = {"out": np.einsum("bt,bth->h", dz, both), "bias": dz.sum(keepdims=True)[0]}
            states = dz[:, :, None] * w["out"]
            for side, part in (("l", states[:, :, :WIDTH]), ("r", states[:, :, WIDTH:][rows, turned])):
                gates, slopes[f"h{side}"] = self._back(part, sides[side][1], w[f"h{side}"])
                gates = gates if side == "l" else gates[rows, turned]
                flat = gates[real]
                slopes[f"x{side}"], slopes[f"b{side}"] = x[real].T @ flat, flat.sum(axis=0)
            for name, slope in slopes.items():
                m, s = moments[name]
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Whether each block of each page is main text.

        Features are weighted for some blocks at a time, and only pages of a
        similar length are read side by side, so a very long page needs little memory.
        """
        weights = np.concatenate([self.weights["xl"], self.weights["xr"]], axis=1)
        weigh = lambda page: np.concatenate([block_features(page[i : i + 1000]) @ weights for i in range(0, len(page), 1000)])
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            # The longest pages first.
            count = max(1, min(64, SIDE_BY_SIDE // len(pages[order[-1]])))
            rows, order = order[-count:], order[:-count]
            x, turned, _ = self._padded([weigh(pages[i]) for i in rows])
            z = self._read(x[:, :, : 4 * WIDTH], x[:, :, 4 * WIDTH :], turned)[-1]
            for i, scores in zip(rows, z):
                out[i] = scores[: len(pages[i])] > 0
        return out


def fit_labeller(pages: DataFrame, most: int = 300) -> BlockLabeller:
    """Train on some ``most`` whole pages of ``pages`` (``page_id``, ``html``)."""
    sample = hashed_sample(pages.where("html is not null"), F.col("page_id"), most).select("html").collect()
    found = [page_blocks(source) for source in sorted(row["html"] for row in sample)]
    labels = [np.array(marked_as_main(blocks), np.float32) for blocks in found]
    return BlockLabeller().fit([block_features(blocks) for blocks in found], labels)


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    White space within a block becomes one space, and blocks are joined by an
    empty line.  A null or empty page, or one without main text, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            found = [page_blocks(source) if source else [] for source in part.column("html").to_pylist()]
            labels = shared.value.label(found)
            texts = ["\n\n".join(b.text for b, main in zip(blocks, own) if main) for blocks, own in zip(found, labels)]
            columns = {"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())}
            return pa.record_batch(columns | {"n_chars": pa.array([len(text) for text in texts], pa.int64())})

        return step

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_slices(rows, make, "page_id bigint, url string, text string, n_chars bigint", column="html")
