"""Score whole texts by a language model and by word frequencies, both learnt from the training documents."""

from __future__ import annotations

import copy
import math
import struct
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices, packed, slices, unpacked
from steeped.llm.attention import AttentionModel
from steeped.llm.samples import hashed_sample
from steeped.llm.tokens import CACHED_WORDS, WordIds
from steeped.session import materialize

#: Words, and the subwords they start with, that make up more than one in so many tokens are looked up in the task;
#: rarer ones are joined to the texts that hold them.
#: No more than so many words can, nor prefixes of one length; in prose it is about a million, of 16 bytes each and more.
FREQUENT = 20_000_000
#: A subword of a word: its id, its chance after those before it, and that of the word's end after it.
ROW = np.dtype([("id", "<u4"), ("chance", "<f4"), ("stop", "<f4")])
CHANCES = struct.Struct("<ff")
UNKNOWN = (0, 0)
#: Distinct words that a task counts before it hands the counts on.
COUNTED = 300_000


def code_of(key: bytes) -> int:
    """What Spark's ``xxhash64`` gives for the same bytes."""
    code = xxhash.xxh64_intdigest(key, 42)
    return code - (1 << 64) if code >> 63 else code


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n``: how often each word occurs in the lower-cased ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        rows = lambda: pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    found.update(text.lower().split() if text else ())
                if len(found) > COUNTED:
                    yield rows()
                    found.clear()
        yield rows()

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def prefix_counts(words: DataFrame, tokenizer: str) -> DataFrame:
    """How often words start with each sequence of subwords (``n``), and how often one is that sequence (``ends``).

    ``prefix`` is the code of the ids as little-endian 32-bit integers and ``last`` the last
    of them; ``words`` has ``word`` and ``n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer)
        for batch in batches:
            found = [ids[word] for word in batch.column("word").to_pylist()]
            sizes = np.array([len(x) // 4 for x in found], np.int64)
            last = np.cumsum(sizes)[sizes > 0] - 1
            n = batch.column("n").to_numpy()
            ends = np.zeros(sizes.sum(), np.int64)
            ends[last] = n[sizes > 0]
            prefixes = [code_of(x[:at]) for x in found for at in range(4, len(x) + 1, 4)]
            lasts = np.frombuffer(b"".join(found), "<i4")
            yield pa.record_batch({"prefix": pa.array(prefixes, pa.int64()), "last": lasts, "n": np.repeat(n, sizes), "ends": ends})
            ids.trim()

    counted = words.mapInArrow(count, "prefix bigint, last int, n bigint, ends bigint")
    return counted.groupBy("prefix", "last").agg(F.sum("n").alias("n"), F.sum("ends").alias("ends"))


class Counts:
    """The numbers that belong to some byte strings, found by the strings' codes in sorted arrays.

    ``rows`` has the codes and then the numbers.  Of a billion strings that are not among a
    million listed ones, one is taken for a listed one with a chance of 1 in 20,000.
    """

    def __init__(self, rows: DataFrame):
        codes, *numbers = (column.to_numpy() for column in rows.toArrow().columns)
        order = np.argsort(codes)
        self.codes = array("q", codes[order].tobytes())
        small = lambda x: array("I", x.astype(np.uint32).tobytes()) if x.max(initial=0) < 1 << 32 else array("q", x.tobytes())
        self.numbers = [small(x[order]) for x in numbers]

    def get(self, key: bytes, default: tuple[int, ...] | None = None) -> tuple[int, ...] | None:
        code = code_of(key)
        at = bisect_left(self.codes, code)
        return tuple(x[at] for x in self.numbers) if at < len(self.codes) and self.codes[at] == code else default

    def __contains__(self, key: bytes) -> bool:
        return self.get(key) is not None


class Logarithms(dict):
    """Maps a word to the logarithm of one more than its count, or to None if it is not among ``counts``."""

    def __init__(self, counts: Counts):
        super().__init__()
        self.counts = counts

    def __missing__(self, word: bytes) -> float | None:
        found = self.counts.get(word)
        self[word] = value = found and math.log10(found[0] + 1)
        return value


class Continuations(dict):
    """Maps a word to a row for each of its subwords: id, chance and the chance that the word ends after it.

    Chances are those of the corpus's words that start with the same subwords.
    They are 0 where no word does; after those any word may start.  Each word
    counts ``left_out`` times less than it occurs: 1 for texts that were counted
    themselves, so that their words look as new as those of other texts.
    """

    def __init__(self, tokenizer: str, prefixes: Counts | dict[bytes, tuple[int, int]], total: int, left_out: int = 0):
        super().__init__()
        self.ids, self.prefixes, self.total, self.left_out = WordIds(tokenizer), prefixes, total, left_out
        self.rare: dict[int, tuple[int, int]] = {}

    def rows(self, ids: bytes) -> bytes:
        before, found, pack, left_out = self.total - self.left_out, [], CHANCES.pack, self.left_out
        for at in range(4, len(ids) + 1, 4):
            # What starts with an unknown sequence is unknown too.
            n, ends = self.prefixes.get(ids[:at]) or self.rare.get(code_of(ids[:at]), UNKNOWN) if before else UNKNOWN
            n, ends = max(n - left_out, 0), max(ends - left_out, 0)
            stop = ends / n if n and at == len(ids) else 1.0
            found.append(ids[at - 4 : at] + pack(n / before if n else 0.0, stop))
            before = n
        return b"".join(found)

    def __missing__(self, word: bytes) -> bytes:
        self[word] = rows = self.rows(self.ids[word])
        return rows

    def sequences(self, texts: list[list[bytes]], end: bytes, rare: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of texts given as words, each text with its end, their chances, and how many ids each text has.

        ``rare`` lists the counts of each text's rare sequences, as ``rare_starts`` finds them.
        """
        prefix, n, ends = (x.to_pylist() for x in rare.flatten().flatten())
        self.rare = dict(zip(prefix, zip(n, ends)))
        found = [b"".join(map(self.__getitem__, words)) + end for words in texts]
        rows = np.frombuffer(b"".join(found), ROW)
        sizes = np.array([len(x) // ROW.itemsize for x in found], np.int64)
        chances = rows["chance"].copy()
        chances[1:] *= rows["stop"][:-1]
        if len(self) > CACHED_WORDS:
            self.clear()
        self.ids.trim()
        return rows["id"].astype(np.int32), chances, sizes


def rare_starts(texts: DataFrame, prefixes: DataFrame, frequent: Broadcast, tokenizer: str) -> DataFrame:
    """For each ``row`` of ``texts``, ``starts``: the counts of all sequences its words start with that are not ``frequent``.

    ``prefixes`` has the counts of the others.  Texts without such sequences are not in the result.
    Texts that share a ``row`` share its ``starts``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, common, known = WordIds(tokenizer), frequent.value, {}
        for batch in batches:
            for part in slices(batch, "text"):
                rows, found = [], []
                for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist()):
                    own: set[int] = set()
                    for word in set(text.lower().split()) if text else ():
                        if (starts := known.get(word)) is None:
                            x = ids[word]
                            known[word] = starts = [code_of(x[:at]) for at in range(4, len(x) + 1, 4) if x[:at] not in common]
                        own.update(starts)
                    rows += [row] * len(own)
                    found += own
                yield pa.record_batch({"row": pa.array(rows, pa.int64()), "prefix": pa.array(found, pa.int64())})
                if len(known) > CACHED_WORDS:
                    known.clear()
                ids.trim()

    found = texts.select("row", "text").mapInArrow(find, "row bigint, prefix bigint").join(prefixes.drop("last"), "prefix")
    return found.groupBy("row").agg(F.collect_set(F.struct("prefix", "n", "ends")).alias("starts"))


def first_model(training: DataFrame, frequencies: np.ndarray, continuations: Continuations, end: bytes, most: int = 800) -> AttentionModel:
    """A model to start from, with the corpus's subword frequencies and what some ``most`` texts teach it."""
    sample = hashed_sample(training, F.col("doc_id"), most).select("text", "starts").toArrow()
    sample = sample.take(pc.sort_indices(sample["text"].fill_null(b""))).combine_chunks()
    texts = [(text or b"").lower().split() for text in sample["text"].to_pylist()]
    model = AttentionModel(frequencies)
    model.fit(*continuations.sequences(texts, end, sample["starts"].combine_chunks()))
    return model


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the arrays of each part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, values in zip(batch.column("part").to_pylist(), batch.column("values").to_pylist()):
            values = np.frombuffer(values, np.float32).astype(np.float64)
            sums[part] = sums[part] + values if part in sums else values
    yield pa.record_batch({"part": pa.array(list(sums), pa.int32()), "values": pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())})


def lessons(training: DataFrame, rare: DataFrame | None, model: AttentionModel, make: Callable[[], Continuations], end_ids: bytes) -> dict[int, np.ndarray]:
    """What all ``training`` texts teach ``model``: each task reads its texts once, and the tasks' lessons are added up.

    ``rare`` has the ``starts`` of each ``row``; without it, ``training`` has them itself.
    The result is as large as the model, however many texts there are.
    """
    shared = training.sparkSession.sparkContext.broadcast(model.light())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lesson, subwords = shared.value.lesson(), make()
        end = subwords.rows(end_ids)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text.lower().split() if text else [] for text in part.column("text").to_pylist()]
                lesson.read(*subwords.sequences(texts, end, part.column("starts")))
        for part, values in lesson.parts():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "values": pa.array([values.astype(np.float32).tobytes()], pa.binary())})

    schema = "part int, values binary"
    texts = training if rare is None else training.join(rare, "row", "left")
    learnt = texts.select("text", "starts").mapInArrow(learn, schema)
    sums = {row["part"]: np.frombuffer(row["values"], np.float32) for row in learnt.repartition("part").mapInArrow(_added, schema).collect()}
    shared.destroy()
    return sums


def score_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``held_out``) by models of the rows not held out.

    A text's tokens are its lower-cased words and one end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in the training
    texts), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies) and ``score`` (by the attention model).  A null or blank text is
    one end.  ``tokenizer`` is the path of a tokenizer file that every executor
    can read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "held_out", F.col("text").cast("binary").alias("text"))
    training = docs.where("not held_out")
    words = materialize(word_counts(training), "word-counts", compression="zstd")
    n_texts = training.count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = sums["n"] + n_texts, sums["distinct"] + bool(n_texts)
    prefixes = materialize(prefix_counts(words, tokenizer), "prefix-counts", compression="zstd")
    end_id = WordIds(tokenizer).tokenizer.get_vocab_size() - 1
    end_ids = end_id.to_bytes(4, "little")
    frequencies = np.zeros(end_id + 1)
    # One row for each subword of the vocabulary at most.
    for row in prefixes.groupBy("last").agg(F.sum("n").alias("n")).collect():
        frequencies[row["last"]] = row["n"]
    frequencies[end_id] += n_texts
    context = docs.sparkSession.sparkContext
    often = F.col("n") > total / FREQUENT
    end_code = code_of(end_ids)
    end_row = docs.sparkSession.createDataFrame([(end_code, end_id, n_texts, n_texts)], prefixes.schema)
    common = prefixes.where(often & (F.col("prefix") != end_code)).unionByName(end_row)
    starts = Counts(common.select("prefix", "n", "ends"))
    frequent_starts = context.broadcast(starts)
    # Texts are known by their content, so they can be read again and need not be stored to be numbered.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    rare = rare_starts(docs, prefixes.where(~often), frequent_starts, tokenizer)
    texts = materialize(unpacked(packed(docs).join(rare, "row", "left").drop("row")), "texts-with-starts", compression="zstd")
    training = texts.where("not held_out")
    continuations = Continuations(tokenizer, starts, max(total, 1), left_out=1)
    model = first_model(training, frequencies, continuations, continuations.rows(end_ids))
    known = lambda: Continuations(tokenizer, frequent_starts.value, max(total, 1), left_out=1)
    model.take(lessons(training, None, model, known, end_ids))
    shared = context.broadcast((model.light(), Counts(words.where(often).select(F.xxhash64("word"), "n"))))
    end_value = math.log10(n_texts + 1)

    def make():
        model, counts = shared.value
        scorer, values = copy.copy(model).freeze(), Logarithms(counts)
        subwords = Continuations(tokenizer, frequent_starts.value, max(total, 1))
        end = subwords.rows(end_ids)

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = [text.lower().split() if text else [] for text in part.column("text").to_pylist()]
            rows, rare, bounds = [], [], [0]
            for tokens in texts:
                looked_up = list(map(values.__getitem__, tokens))
                other = Counter(compress(tokens, [x is None for x in looked_up]))
                known = len(tokens) - other.total()
                rows.append((len(tokens) + 1, known + bool(n_texts), sum(filter(None, looked_up)) + end_value))
                rare.append(other)
                bounds.append(bounds[-1] + len(other))
            if len(values) > CACHED_WORDS:
                values.clear()
            scores = scorer.score(*subwords.sequences(texts, end, part.column("starts")))
            pairs = pa.StructArray.from_arrays(
                [
                    pa.array([word for found in rare for word in found], pa.binary()),
                    pa.array([n for found in rare for n in found.values()], pa.int32()),
                ],
                ["word", "times"],
            )
            return pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"),
                    "n_tokens": pa.array([row[0] for row in rows], pa.int64()),
                    "known": pa.array([row[1] for row in rows], pa.int64()),
                    "value": pa.array([row[2] for row in rows], pa.float64()),
                    "score": pa.array(scores),
                    "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
                }
            )

        return step

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, value double, score double,"
        " rare array<struct<word binary, times int>>"
    )
    scored = map_slices(texts, make, schema).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scores", compression="zstd")
    rare = scored.select("row", F.inline("rare")).join(words.where(~often), "word")
    sums = rare.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_value")
    )
    joined = scored.drop("rare").join(sums, "row", "left")
    value = F.col("value") + F.coalesce("more_value", F.lit(0.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (value - F.col("n_tokens") * F.lit(math.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )
