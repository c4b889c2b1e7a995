"""Identify a text's language in two steps: its family first, then the language within it.

Closely related languages are told apart by linear support vector machines, one
for each pair, that only ever saw these two.  Families are told apart in the
same way.  Features are hashed three-byte strings of the lower-cased letters.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.llm.samples import hashed_sample

#: Language codes by family; a language of no listed family is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tk uz",
    "finnic": "et fi",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BINS = 1 << 13
#: Texts are cut to pieces of so many bytes for training, so that short texts are told apart as well.
PIECE = 300
UNKNOWN = "und"
#: Bytes of text that are judged at once; their features take some 30 times as much.
SLICE = 1 << 20
ASCII_LETTER = re.compile(rb"[A-Za-z]").search

_LOWER = np.full(256, 32, np.uint8)
_LOWER[97:123] = _LOWER[65:91] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (ASCII_LETTER(text) is not None or any(c.isalpha() for c in text.decode("utf-8", "replace")))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all three-byte strings, and where each text's begin; words are set off by a space."""
    data = _LOWER[np.frombuffer(b" " + b"  ".join(texts) + b"  ", np.uint8)]
    # In the two-byte letters of Latin scripts, capitals stand 32 before their small letters.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 32
    wide = data.astype(np.uint32)
    mixed = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761)
    starts = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
    return (mixed >> 19).astype(np.int32), starts


def _fit_pair(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by dual coordinate descent; y is 1 or -1."""
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    diagonal = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    order = np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gradient = y[i] * float(weights @ x[i]) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - gradient / diagonal[i], 0.0)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return weights


class LanguageModel:
    """Pairwise machines between families, and between the languages of each family.

    They learn from ``most_pieces`` random pieces of each language's texts at most.
    """

    def __init__(self, texts: list[bytes], languages: list[str], most_pieces: int = 1000):
        pieces = [(t[i : i + PIECE], lang) for t, lang in zip(texts, languages) for i in range(0, len(t), PIECE)]
        self.languages = sorted({lang for _, lang in pieces})
        rng, chosen = np.random.default_rng(1), []
        for language in self.languages:
            own = [piece for piece, lang in pieces if lang == language]
            chosen += [(own[i], language) for i in rng.permutation(len(own))[:most_pieces]]
        x = np.zeros((len(chosen), BINS), np.float32)
        for i, (piece, _) in enumerate(chosen):
            x[i] = np.bincount(_grams([piece])[0][: len(piece) + 1], minlength=BINS) / (len(piece) + 1)
        scale = 1 / max(float(np.sqrt(np.einsum("ij,ij->i", x, x).mean())), 1e-9) if len(x) else 1.0
        x *= np.float32(scale)
        language = np.array([lang for _, lang in chosen])
        family = np.array([FAMILY_OF.get(lang, lang) for lang in language])
        self.families = sorted(set(family.tolist()))
        self.members = {f: sorted(set(language[family == f].tolist())) for f in self.families}
        self.pairs, machines = [], []
        for names, groups in ((family, [self.families]), (language, self.members.values())):
            for a, b in (pair for group in groups for pair in combinations(group, 2)):
                rows = (names == a) | (names == b)
                self.pairs.append((a, b))
                machines.append(_fit_pair(x[rows], np.where(names[rows] == a, 1, -1)) * np.float32(scale))
        self.machines = machines

    def _choose(self, names: list[str], margins: dict) -> tuple[np.ndarray, np.ndarray]:
        """For each text the name that wins most pairs, by summed margins among equals, and its least sure win."""
        n = len(next(iter(margins.values()))) if margins else 0
        wins = np.zeros((len(names), n))
        least = np.full((len(names), n), np.inf)
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            margin = margins[a, b]
            wins[i] += (margin > 0) + np.tanh(margin) / (2 * len(names))
            wins[j] += (margin <= 0) - np.tanh(margin) / (2 * len(names))
            least[i], least[j] = np.minimum(least[i], margin), np.minimum(least[j], -margin)
        best = wins.argmax(axis=0)
        return best, least[best, np.arange(n)]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The language of each whole text and how sure it is, from 0 to 1."""
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = np.array([i for i, text in enumerate(texts) if has_letter(text)], np.int64)
        if not len(rows) or not self.languages:
            return found.tolist(), score
        bins, starts = _grams([texts[i] for i in rows])
        sizes = np.diff(np.append(starts, len(bins) + 1)) - 1
        margins = {("", ""): np.zeros(len(rows))}
        for pair, machine in zip(self.pairs, self.machines):
            margins[pair] = np.add.reduceat(machine[bins], starts, dtype=np.float64) / sizes
        family, sure = self._choose(self.families, margins)
        score[rows] = 1 / (1 + np.exp(-4 * sure))
        for k, name in enumerate(self.families):
            own = np.flatnonzero(family == k)
            language, sure = self._choose(self.members[name], {p: m[own] for p, m in margins.items()})
            found[rows[own]] = np.array(self.members[name], object)[language]
            score[rows[own]] *= 1 / (1 + np.exp(-4 * sure))
        return found.tolist(), score


def fit_language_model(labelled: DataFrame, most: int = 300, most_pieces: int = 1000) -> LanguageModel:
    """Fit on some ``most`` texts of each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The texts are cut to pieces of ``PIECE`` bytes, of which ``most_pieces`` of
    each language are learnt from.  On held-out texts, two and four times the
    default were no more accurate.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    rows = hashed_sample(usable, F.col("doc_id"), most, "lang").select("lang", F.col("text").cast("binary").alias("text"))
    found = sorted((row["lang"], bytes(row["text"])) for row in rows.collect())
    return LanguageModel([text for _, text in found], [lang for lang, _ in found], most_pieces)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the data that models must not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` from the whole ``text``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            languages, score = shared.value.predict(part.column("text").to_pylist())
            columns = {name: part.column(name) for name in names}
            columns["text"] = columns["text"].cast(pa.string(), safe=False)
            return pa.record_batch(columns | {"lang_pred": pa.array(languages, pa.string()), "score": pa.array(score)})

        return step

    rows = docs.select(*names).withColumn("text", F.col("text").cast("binary"))
    return map_slices(rows, make, schema, limit=SLICE)
