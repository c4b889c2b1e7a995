"""Remove long strings that occur more than once anywhere in a corpus.

Prefix-free parsing cuts texts at triggers chosen by a rolling hash, so equal
strings are cut alike wherever they stand.  Here the trigger of a string is the
place of the smallest hash near its start.  All strings of one trigger form a
phrase; the dictionary of distinct phrases stands for every string in the
corpus, and a phrase that occurs twice settles all its strings at once.  Only
where phrases agree in part, at the edges of copied passages, are the single
strings compared, one occurrence of each distinct phrase for all.

A string's place in the order of all suffixes matters here only in so far as
its neighbours are equal over the whole length, so phrases and strings are
grouped by 64-bit hashes and never sorted as text.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from steeped.llm.arrow import map_slices, packed, text_bounds
from steeped.session import materialize

#: Bytes over which the rolling hash runs, and starts among which a string's trigger is the smallest.
GRAM, REACH = 8, 128
#: Bytes of text whose hashes a task holds at once; their arrays take some 100 times as much.
SLICE = 1 << 19
#: Bytes of the checksum that stands for a word where passages are measured in words.
CODE = 4
WORD = re.compile(rb"\S+")
BASE = 0x5851F42D4C957F2D
PLACE_BITS = np.uint64(31)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest slice needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, out=powers))


class _Hashes:
    """Hashes of any string within some bytes."""

    def __init__(self, data: np.ndarray, powers: _Powers):
        powers.grow(len(data) + 1)
        self.down = powers.down
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start]).view(np.int64)


def _phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The first and last start and the trigger of each phrase: of the strings that share a trigger."""
    reach = min(REACH, length // 2)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    grams = np.ndarray(len(data) - GRAM + 1, "<u8", data.tobytes(), strides=(1,))
    # The place in the low bits makes the first of equal hashes the smallest.
    least = _mixed(grams ^ np.uint64(BASE)) >> PLACE_BITS << PLACE_BITS
    least |= np.arange(len(least), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.zeros(len(data) + 1, np.int8)
    full = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(starts, bounds[full], 1)
    np.add.at(starts, bounds[full + 1] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(starts, dtype=np.int8))
    triggers = (least[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(triggers)) + 1
    first = np.concatenate([[0], cuts]).astype(np.int64)[: len(starts)]
    last = np.concatenate([cuts, [len(starts)]]).astype(np.int64)[: len(first)] - 1
    return starts[first], starts[last], triggers[first]


def _phrase_rows(docs: DataFrame, length: int, whole: bool) -> DataFrame:
    """``core`` of each phrase, the part that all its strings share; with ``whole``, also its place and whole hash."""

    def make():
        powers = _Powers()
        core_length = length - min(REACH, length // 2) + 1

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            data, bounds = text_bounds(part.column("text"))
            first, last, trigger = _phrases(data, bounds, length)
            hashes = _Hashes(data, powers)
            found = {"core": pa.array(hashes.of(trigger, trigger + core_length))}
            if whole:
                row = np.searchsorted(bounds, first, side="right") - 1
                found["phrase"] = pa.array(hashes.of(first, last + length))
                found["row"] = part.column("row").take(pa.array(row))
                found["first"] = pa.array((first - bounds[row]).astype(np.int32))
                found["last"] = pa.array((last - bounds[row]).astype(np.int32))
            return pa.record_batch(found)

        return step

    rows = docs.select("row", F.col("text").cast("binary").alias("text"))
    schema = "core bigint" + ", phrase bigint, row bigint, first int, last int" * whole
    return map_slices(rows, make, schema, limit=SLICE)


def _string_rows(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Each string of the listed ``phrases`` (``row``, ``first``, ``last``, ``n``): its hash and place."""

    def make():
        powers, unpack = _Powers(), zstandard.ZstdDecompressor().decompress

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            out = [[np.zeros(0, np.int64)] for _ in range(4)]
            columns = [part.column(name).to_pylist() for name in ("text", "row", "phrases")]
            for text, row, listed in zip(*columns):
                hashes = _Hashes(np.frombuffer(unpack(text), np.uint8), powers)
                first, last, n = (np.array([x[k] for x in listed], np.int64) for k in ("first", "last", "n"))
                sizes = last - first + 1
                start = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                for k, x in enumerate((hashes.of(start, start + length), np.full(len(start), row), start)):
                    out[k].append(x)
                out[3].append(np.repeat(n, sizes))
            return pa.record_batch(
                {name: pa.array(np.concatenate(x)) for name, x in zip(("string", "row", "start", "n"), out)}
            )

        return step

    listed = phrases.groupBy("row").agg(F.collect_list(F.struct("first", "last", "n")).alias("phrases"))
    rows = packed(docs.select("row", "text")).join(listed, "row")
    return map_slices(rows, make, "string bigint, row bigint, start bigint, n bigint", limit=SLICE // 4)


def repeated_starts(docs: DataFrame, length: int = 400) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere in the texts of ``docs`` (``row``, ``text``).

    Returns ``row``, ``first`` and ``last``: ranges of such starts, in bytes from the text's start.
    """
    twice = materialize(
        _phrase_rows(docs, length, whole=False).groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"),
        "cores",
    )
    found = materialize(_phrase_rows(docs, length, whole=True).join(twice, "core"), "phrases")
    one = F.min(F.struct("row", "first", "last")).alias("one")
    distinct = materialize(found.groupBy("core", "phrase").agg(F.count("*").alias("n"), one), "dictionary")
    again = distinct.where("n > 1").select("core", "phrase")
    whole = found.join(again, ["core", "phrase"], "left_semi").select("row", "first", "last")
    mixed = materialize(distinct.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core"), "mixed")
    compared = distinct.join(mixed, "core").select("one.*", "n")
    strings = materialize(_string_rows(docs, compared, length), "strings")
    equal = materialize(strings.groupBy("string").agg(F.count("*").alias("k")).where("k > 1").select("string"), "equal")
    single = strings.where("n = 1").join(equal, "string", "left_semi")
    return whole.unionByName(
        single.select("row", F.col("start").cast("int").alias("first"), F.col("start").cast("int").alias("last"))
    )


def _word_codes(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``row``, ``text``) with a checksum of each word in turn as ``text``.

    Equal runs of words thus are equal strings of one length.
    """

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        words = [text.split() if text else [] for text in part.column("text").to_pylist()]
        codes = [np.fromiter(map(zlib.crc32, found), "<u4", len(found)).tobytes() for found in words]
        return pa.record_batch({"row": part.column("row"), "text": pa.array(codes, pa.binary())})

    rows = docs.select("row", F.col("text").cast("binary").alias("text"))
    return map_slices(rows, lambda: step, "row bigint, text binary", limit=SLICE)


def repeated_words(docs: DataFrame, length: int) -> DataFrame:
    """As ``repeated_starts``, for runs of ``length`` words: places are numbers of words from the text's start."""
    found = repeated_starts(materialize(_word_codes(docs), "word-codes"), length * CODE)
    # Strings that start within a code are no runs of words.
    whole = found.select("row", F.ceil(F.col("first") / CODE).cast("int").alias("first"), F.floor(F.col("last") / CODE).cast("int").alias("last"))
    return whole.where("first <= last")


def without_repeats(docs: DataFrame, length: int = 400, as_string: bool = False, words: bool = False) -> DataFrame:
    """Remove from each ``text`` every byte covered by a string of ``length`` bytes that also starts elsewhere.

    The other place may be in the same text; matches never cross texts, and all
    are judged on the input.  Returns all columns of ``docs`` with ``text`` as
    the remaining UTF-8 bytes, and ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs).  Removal may cut characters in two; with ``as_string``
    the text is a string without such rests.  With ``words``, ``length`` counts
    words between white space, whatever white space stands between them; what
    follows a removed run up to the next word goes with it.  A null
    text gives an empty one; repeated rows remove each other.  ``docs`` should
    come from files or a written table, as it is read several times.
    """
    docs = docs.withColumn("_row", F.monotonically_increasing_id())
    ranges = (repeated_words if words else repeated_starts)(docs.select(F.col("_row").alias("row"), "text"), length)
    spans = ranges.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    rows = packed(docs).join(spans, "_row", "left").drop("_row")
    counts = ["n_bytes", "n_removed", "n_spans"]
    kept = [f for f in rows.schema.fields if f.name not in {"_spans", *counts}]
    kind = StringType() if as_string else BinaryType()
    kept = [StructField("text", kind) if f.name == "text" else f for f in kept]
    schema = StructType(kept + [StructField(name, LongType()) for name in counts])

    def make():
        unpack = zstandard.ZstdDecompressor().decompress

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            texts, found = [], []
            for packed, listed in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                text = unpack(packed) if packed else b""
                pieces, at, removed, runs = [], 0, 0, 0
                end = -1
                covered = sorted((x["first"], x["last"] + length) for x in listed or ())
                if words and covered:
                    places = [word.start() for word in WORD.finditer(text)] + [len(text)]
                    covered = [(places[first], places[last]) for first, last in covered]
                for first, last in covered:
                    if first > end:
                        pieces.append(text[at:first])
                        runs += 1
                        removed += last - first
                    elif last > end:
                        removed += last - end
                    end = at = max(end, last)
                left = b"".join(pieces) + text[at:] if pieces else text
                texts.append(left.decode("utf-8", "ignore") if as_string else left)
                found.append((len(text), removed, runs))
            columns = {f.name: part.column(f.name) for f in kept} | {"text": pa.array(texts, pa.string() if as_string else pa.binary())}
            numbers = np.array(found, np.int64).reshape(-1, 3)
            return pa.record_batch(columns | {name: pa.array(numbers[:, k]) for k, name in enumerate(counts)})

        return step

    return map_slices(rows, make, schema)
