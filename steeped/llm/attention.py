"""A small causal language model: one self-attention layer over subword ids, in numpy.

The next subword is drawn from a mixture of fixed distributions over the
vocabulary and one that the caller gives with each subword; attention over the
context and the last subword set the weights of the mixture.  So scoring never
normalises over the vocabulary.  Attention is
trained by gradient ascent on the likelihood, the distributions by
expectation maximisation from the same batches.  A first model comes from random
blocks; lessons, which can run side by side, then read every block of a corpus
and are added up.

A text is cut into blocks.  Each block is scored once, with the block before it
as further context: windows of two blocks overlap by one.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Subwords that a window scores; its context reaches back through as many more.
BLOCK = 32
#: Blocks that are scored in one batch, so that its arrays stay in the processor's cache.
BATCH = 192
#: Share of the whole corpus's subword frequencies in every prediction.
FLOOR = 0.02
#: The scores of the mixtures lie within this distance of 0, so that their exponentials stay finite.
MOST = 60.0
#: Weights that do not belong to one subword.
SHARED = ("query", "key", "value", "last", "shift", "distance")
#: Subwords whose sums make up one part of a lesson.
PART = 512
#: A 32-bit float's exponent starts at bit 23, with 127 for 1: ``ONE + STEP * x`` read as a float is about ``exp(x)``.
ONE, STEP = np.float32(127 << 23), np.float32((1 << 23) / np.log(2))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _sums_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and the sum of each one's rows."""
    order = np.argsort(ids, kind="stable")
    found, first = np.unique(ids[order], return_index=True)
    return found, np.add.reduceat(rows[order], first, axis=0) if len(found) else rows


def _weights(x: np.ndarray) -> np.ndarray:
    """About ``exp`` of numbers given as ``ONE + STEP * number``; overwrites ``x``.

    Exact at powers of two and linear between them, at most 6% off and several times
    faster than the exact function.  What is divided by their sum is still a distribution.
    """
    return np.maximum(x, 0, out=x).astype(np.int32).view(np.float32)


def blocks_of(
    ids: np.ndarray, chances: np.ndarray, sizes: np.ndarray, start: int, filler: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into rows of ``BLOCK`` inputs with the subwords that follow them.

    ``ids`` holds texts of ``sizes`` ids in turn.  A text's first input is
    ``start``.  Returns inputs, targets (``filler`` past the end), the targets'
    given ``chances`` (1 past the end) and whether a row continues the one before.
    """
    rows = -(-sizes // BLOCK)
    first = np.cumsum(rows) - rows
    place = np.arange(len(ids)) + np.repeat(first * BLOCK - np.cumsum(sizes) + sizes, sizes)
    targets = np.full(rows.sum() * BLOCK, filler, np.int32)
    targets[place] = ids
    given = np.ones(len(targets), np.float32)
    given[place] = chances
    inputs = np.empty_like(targets)
    inputs[1:] = targets[:-1]
    inputs[first[rows > 0] * BLOCK] = start
    inputs[inputs == filler] = start
    continued = np.ones(len(targets) // BLOCK, bool)
    continued[first[rows > 0]] = False
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), given.reshape(-1, BLOCK), continued


class AttentionModel:
    """Trained on id sequences over a vocabulary whose corpus frequencies are given."""

    def __init__(self, frequencies: np.ndarray, width: int = 24, mixtures: int = 48, seed: int = 7):
        rng, size = np.random.default_rng(seed), len(frequencies)
        self.size, self.start = size, size
        self.unigram = ((frequencies + 1) / (frequencies.sum() + size)).astype(np.float32)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "embedding": rng.standard_normal((size + 1, width)).astype(np.float32),
            "query": normal(width, 16),
            "key": normal(width, 16),
            "value": normal(width, mixtures),
            "last": normal(width, mixtures),
            "shift": np.zeros(mixtures, np.float32),
            "distance": -0.05 * np.arange(2 * BLOCK, dtype=np.float32),
        }
        self.moments, self.steps = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in self.weights.items()}, 0
        self.counts = self.unigram[:, None] * rng.gamma(1.0, 1.0, (size, mixtures)).astype(np.float32) * 1000
        # Query i of a block stands at place BLOCK + i of the window.
        self.gaps = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)[None, :]
        self._emissions()

    def _emissions(self) -> None:
        total = self.counts.sum(axis=0) + 200
        self.emission = np.append((self.counts + 200 * self.unigram[:, None]) / total, np.zeros((1, len(total))), axis=0)
        self.emission = self.emission.astype(np.float32)

    def _mask(self, continued: np.ndarray) -> np.ndarray:
        """What is added to the attention scores: distances, and a bar to later places and other texts."""
        bias = np.where(self.gaps >= 0, self.weights["distance"][np.maximum(self.gaps, 0)], -1e9).astype(np.float32)
        barred = np.where(np.arange(2 * BLOCK) < BLOCK, np.float32(-1e9), np.float32(0))
        return bias + np.where(continued[:, None, None], np.float32(0), barred)

    def _chances(self, targets: np.ndarray, given: np.ndarray) -> np.ndarray:
        """Each distribution's chance of the targets; the first distribution is the given one."""
        chances = self.emission[targets]
        chances[:, :, 0] = given
        return chances

    def fit(
        self, ids: np.ndarray, chances: np.ndarray, sizes: np.ndarray, steps: int = 350, batch: int = 160, rate: float = 0.02
    ) -> None:
        """Train on random blocks of texts of ``sizes`` ids; ``chances`` is what the given distribution says of each id."""
        inputs, targets, given, continued = blocks_of(ids, chances, sizes, self.start, self.size)
        before = np.roll(inputs, 1, axis=0)
        rng = np.random.default_rng(11)
        for step in range(1, steps + 1 if len(inputs) else 0):
            rows = rng.integers(0, len(inputs), batch)
            found, duty = self._step(np.concatenate([before[rows], inputs[rows]], axis=1), targets[rows], given[rows], continued[rows], rate)
            fade = 1 - 1 / (step + 2) ** 0.6
            self.counts *= fade
            self.counts[found] += duty * np.float32((1 - fade) * 100)
            if step % 4 == 0 or step == steps:
                self._emissions()

    def _step(
        self, window: np.ndarray, goal: np.ndarray, given: np.ndarray, continued: np.ndarray, rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move the weights once by the likelihood of ``goal``; return its distinct ids and each distribution's share in them."""
        w = self.weights
        x = w["embedding"][window]
        own = x[:, BLOCK:]
        q, k, v = own @ w["query"], x @ w["key"], x @ w["value"]
        p = _softmax(q @ k.transpose(0, 2, 1) + self._mask(continued))
        mix = _softmax(p @ v + own @ w["last"] + w["shift"])
        duty = mix * self._chances(goal, given)
        real = (goal < self.size)[:, :, None]
        duty *= real / np.maximum(duty.sum(axis=-1, keepdims=True), np.float32(1e-30))
        dz = (duty - mix * real) / np.float32(goal.size)
        dp = dz @ v.transpose(0, 2, 1)
        ds = p * (dp - np.einsum("bij,bij->bi", dp, p)[:, :, None])
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, p.transpose(0, 2, 1) @ dz
        flat = lambda a: a.reshape(-1, a.shape[-1])
        dx = dk @ w["key"].T + dv @ w["value"].T
        dx[:, BLOCK:] += dq @ w["query"].T + dz @ w["last"].T
        seen, embedding = _sums_by_id(window.ravel(), flat(dx))
        gaps = np.bincount(np.maximum(self.gaps, 0).ravel(), ds.sum(axis=0).ravel(), 2 * BLOCK)
        slopes = {
            "embedding": embedding,
            "query": flat(own).T @ flat(dq),
            "key": flat(x).T @ flat(dk),
            "value": flat(x).T @ flat(dv),
            "last": flat(own).T @ flat(dz),
            "shift": flat(dz).sum(axis=0),
            "distance": gaps.astype(np.float32),
        }
        self.steps += 1
        for name, slope in slopes.items():
            # Only subwords in the window have a slope.
            rows = seen if name == "embedding" else slice(None)
            m, s = (moment[rows] for moment in self.moments[name])
            m = m + 0.1 * (slope - m)
            s = s + 0.01 * (slope**2 - s)
            self.moments[name][0][rows], self.moments[name][1][rows] = m, s
            w[name][rows] += rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)
        kept = goal.ravel() < self.size
        return _sums_by_id(goal.ravel()[kept], flat(duty)[kept])

    def lesson(self) -> Lesson:
        """What a part of the corpus teaches this model, which itself stays as it is."""
        return Lesson(self)

    def take(self, sums: dict[int, np.ndarray]) -> None:
        """Learn from the summed ``parts`` of all lessons.

        Weights move by the mean of what the lessons moved them by, and the
        distributions are those of all the subwords read.
        """
        if not sums:
            return
        n, moved = sums[-1][0], sums[-1][1:]
        for name in SHARED:
            w = self.weights[name]
            w += (moved[: w.size] / n).reshape(w.shape).astype(np.float32)
            moved = moved[w.size :]
        width = self.weights["embedding"].shape[1]
        table = np.concatenate([sums[part].reshape(-1, 1 + width + self.counts.shape[1]) for part in range(len(sums) - 1)])
        self.weights["embedding"] += (table[:, 1 : 1 + width] / np.maximum(table[:, :1], 1)).astype(np.float32)
        self.counts = table[:-1, 1 + width :].astype(np.float32)
        self._emissions()

    def light(self) -> AttentionModel:
        """A copy to be sent to tasks, without what ``lesson`` and ``freeze`` work out anew."""
        model = copy.copy(self)
        model.emission = model.moments = None
        return model

    def freeze(self) -> AttentionModel:
        """Work out each subword's query, key, value and mixture weights, and drop what only training needs."""
        self._emissions()
        w = self.weights
        e = w["embedding"]
        limited = lambda x: np.clip(x, -MOST / 2, MOST / 2) * STEP
        value = np.append(limited(e @ w["value"]), np.ones((len(e), 1), np.float32), axis=1)
        self.tables = [e @ w["query"] * STEP, e @ w["key"], value, limited(e @ w["last"] + w["shift"]) + ONE]
        floor = np.append(self.unigram, 1)[:, None]
        # A filler has probability one, so it adds nothing to a score.
        self.emission[-1] = 1
        self.emission = ((1 - FLOOR) * self.emission + FLOOR * floor).astype(np.float32)
        self.distances = self._mask(np.array([False, True])) * STEP
        self.counts = self.weights = self.moments = None
        return self

    def score(self, ids: np.ndarray, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log10 probability of each text, every id counted once."""
        inputs, targets, given, continued = blocks_of(ids, chances, sizes, self.start, self.size)
        query, key, value, last = self.tables
        found = np.empty(len(inputs))
        # A view of each block with the one before it, as columns.
        windows = lambda rows: sliding_window_view(rows.reshape(-1, rows.shape[-1]), 2 * BLOCK, axis=0)[::BLOCK]
        for at in range(0, len(inputs), BATCH):
            rows = slice(at, at + BATCH)
            own = inputs[rows]
            # The first block of all continues none, so any block may stand before it.
            joined = inputs[at - 1 : at + BATCH] if at else np.concatenate([own[:1], own])
            p = query[own] @ windows(key[joined])
            p += self.distances[continued[rows].astype(np.int8)]
            p += ONE - p.max(axis=-1, keepdims=True)
            # The last column of the values is 1, so that of the sums is the attention's total.
            mix = _weights(p) @ windows(value[joined]).transpose(0, 2, 1)
            mix = mix[:, :, :-1] / mix[:, :, -1:]
            mix += last[own]
            mix = _weights(mix)
            chance = np.einsum("bik,bik->bi", mix, self._chances(targets[rows], given[rows]))
            chance /= np.einsum("bik->bi", mix)
            found[rows] = np.log10(chance, dtype=np.float64).sum(axis=1)
        out = np.zeros(len(sizes))
        full = np.flatnonzero(sizes)
        if len(full):
            blocks = -(-sizes[full] // BLOCK)
            out[full] = np.add.reduceat(found, np.cumsum(blocks) - blocks)
        return out


class Lesson:
    """Reads texts once, block by block, and keeps what they teach a model."""

    def __init__(self, model: AttentionModel):
        self.before, self.model = model, copy.copy(model)
        self.model._emissions()
        self.model.weights = {name: x.copy() for name, x in model.weights.items()}
        self.model.moments, self.model.steps = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in model.weights.items()}, 0
        self.counts, self.seen, self.blocks = np.zeros_like(model.counts, np.float64), np.zeros(model.size + 1), 0

    def read(self, ids: np.ndarray, chances: np.ndarray, sizes: np.ndarray, batch: int = 160, rate: float = 0.005) -> None:
        """Learn from every block of texts of ``sizes`` ids, as ``AttentionModel.fit`` does from random ones."""
        model = self.model
        inputs, targets, given, continued = blocks_of(ids, chances, sizes, model.start, model.size)
        before = np.roll(inputs, 1, axis=0)
        order = np.random.default_rng(12).permutation(len(inputs))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            window = np.concatenate([before[rows], inputs[rows]], axis=1)
            found, duty = model._step(window, targets[rows], given[rows], continued[rows], rate)
            self.counts[found] += duty
        self.seen += np.bincount(inputs.ravel(), minlength=model.size + 1)
        self.blocks += len(inputs)

    def parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Numbered arrays; those of several lessons can be added up by number."""
        if not self.blocks:
            return
        moved = {name: x - self.before.weights[name] for name, x in self.model.weights.items()}
        yield -1, np.concatenate([[self.blocks], *(self.blocks * moved[name].ravel() for name in SHARED)])
        seen, counts = self.seen[:, None], np.append(self.counts, np.zeros((1, self.counts.shape[1])), axis=0)
        table = np.concatenate([seen, seen * moved["embedding"], counts], axis=1)
        for part, at in enumerate(range(0, len(table), PART)):
            yield part, table[at : at + PART].ravel()
