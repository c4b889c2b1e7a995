"""Group rare spellings of a word with its common one.

Two words are near if they differ by one inserted, deleted or replaced
letter.  Near words are found by pivotal grams.  All letter pairs (bigrams) of
the vocabulary are ordered by frequency, rarest first, and a word's *prefix*
are its three first bigrams in that order, with all that tie with the third.
Two of them that do not overlap are its *pivots*.  One edit spoils at most
one pivot, and the other one is in the near word's prefix if that prefix
reaches at least as far in the order; else the roles change.

Position limits make the index keys narrow: an edit right of a pivot leaves
all letters up to the pivot as they are, and an edit left of it all letters
from the pivot on.  So pivots meet only bigrams with the same beginning or the
same ending, in words whose length differs by one at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import slices
from steeped.session import materialize

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that one task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Shortest words that always have three bigrams with two that do not overlap.
SHORTEST = 4


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters in the column ``text`` that are long and frequent enough.

    Only A-Z are lower-cased.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    if text:
                        found.update(LETTERS.findall(text.lower().decode("utf-8", "replace")))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    long = counts.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def bigram_order(words: DataFrame) -> dict[str, int]:
    """How often each pair of letters occurs in the vocabulary: one entry for each pair in use, 8,100 at most."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    return {row.gram: row["count"] for row in grams.groupBy("gram").count().collect()}


def _pivots(places: list[tuple[int, str, int]]) -> tuple[int, int]:
    """The two of some bigrams (frequency, bigram, position) that do not overlap and are rarest together.

    ``places`` is in order of position.  The best pair that ends at a bigram
    needs only the rarest bigram that ends before it.
    """
    best: tuple[int, int, int] | None = None
    rarest: list[tuple[int, int]] = []  # of each bigram and those before it, the rarest one's frequency and position
    ended = 0
    for frequency, _, at in places:
        while places[ended][2] + 2 <= at:
            ended += 1
        if ended:
            pair = (frequency + rarest[ended - 1][0], rarest[ended - 1][1], at)
            best = min(best or pair, pair)
        rarest.append(min(rarest[-1], (frequency, at)) if rarest else (frequency, at))
    return best[1:]


def index_keys(word: str, frequency: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Keys (length, mark) that a word looks up by its pivots, and those under which its prefix is found.

    A mark is a checksum of the letters up to a bigram, or from a bigram on.
    """
    grams = [(frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1)]
    last = sorted(grams)[2][:2]
    prefix = [gram for gram in grams if gram[:2] <= last]
    letters, size = [letter.encode() for letter in word], len(word)
    chain = lambda parts, seed: list(accumulate(parts, lambda mark, letter: crc32(letter, mark), initial=seed))
    begins, ends = chain(letters, 0), chain(reversed(letters), 1)
    marks = lambda at: (2 * begins[at + 2], 2 * ends[size - at] + 1)
    asks = [(size + more, mark) for at in _pivots(prefix) for mark in marks(at) for more in (-1, 0, 1)]
    return asks, [(size, mark) for _, _, at in prefix for mark in marks(at)]


def letter_bits(word: str) -> int:
    """A bit for each letter in use; few letters share one."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 63
    return bits


def near_pairs(words: DataFrame) -> DataFrame:
    """All ordered pairs of different words one edit apart: ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has ``word`` and ``n``, each word once and of ``SHORTEST`` code
    points or more.
    """
    frequency = bigram_order(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "word", 256 << 10):
                rows = []
                for word, n in zip(part.column("word").to_pylist(), part.column("n").to_pylist()):
                    asks, keys = index_keys(word, frequency)
                    found = (word, n, letter_bits(word))
                    rows += [(True, *key, *found) for key in asks] + [(False, *key, *found) for key in keys]
                yield pa.record_batch(list(zip(*rows)), ["asks", "length", "mark", "word", "n", "bits"])

    schema = "asks boolean, length bigint, mark bigint, word string, n bigint, bits bigint"
    rows = materialize(words.select("word", "n").mapInArrow(index, schema), "grams")
    asking = rows.where("asks").select("length", "mark", F.col("bits").alias("a_bits"), F.struct("word", "n").alias("a"))
    found = rows.where("not asks").select("length", "mark", F.col("bits").alias("b_bits"), F.struct("word", "n").alias("b"))
    # One edit changes two letter bits at most, which is quicker to see than the edit itself.
    alike = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 2
    one_edit = (F.col("a.word") != F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = asking.join(found, ["length", "mark"]).where(alike & one_edit)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the last form that it leads to, as ``root``; each pass doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left")
        step = step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = materialize(step, "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The common spelling of each rare one among ``words`` (``word``, ``n``).

    A word's ``form`` is its near word with the largest ``n``, ties going to the
    first in code point order, if that one is ``ratio`` times as frequent; else
    null.  Also returns ``root``, where a chain of forms ends (the word itself
    without a form), ``n_near``, the number of near words, and ``form_n``.
    Null words are left out, and repeated ones count once, with their largest ``n``.
    """
    words = materialize(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.max("n").alias("n")), "words")
    if not words.where(F.length("word") < SHORTEST).isEmpty():
        raise ValueError(f"words need {SHORTEST} letters or more")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    accepted = -F.col("first.less") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(accepted, F.col("first.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(accepted, -F.col("first.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
