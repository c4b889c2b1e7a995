"""Choose documents that resemble a target text collection, by importance resampling.

Words and short word runs are hashed into buckets.  A bucket gains when it is
more common in the target than in the corpus, and a document weighs the mean
gain of its features.  Adding Gumbel noise to the weights and taking the
highest sums draws without replacement, in proportion to the weights.

The cutoff among the sums is found without sorting them: a quantile sketch
gives a bracket around it, exact counts outside the bracket prove that the
cutoff lies inside or widen it, and only the bracket's rows are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices, slices
from steeped.operators.sequence import assign_dense_ids
from steeped.session import materialize

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _features(text: bytes | None, width: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``width`` words."""
    words = text.translate(WORD_BYTES).split() if text else []
    found = list(words)
    for n in range(2, width + 1):
        found += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), found


def _buckets(features: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, features), np.int64, len(features)) % buckets


def feature_counts(texts: DataFrame, buckets: int, width: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    total += np.bincount(_buckets(_features(text, width)[1], buckets), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.record_batch({"bucket": full, "n": total[full]})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    # One row for each bucket at most.
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    n = len(corpus)
    below, above = float(target.sum() + n), float(corpus.sum() + n)
    ratios = [(t + 1.0) * above / ((s + 1.0) * below) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features rounded down."""
    buckets = len(gains)

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in part.column("text").to_pylist():
                words, features = _features(text, width)
                total = int(gains[_buckets(features, buckets)].sum())
                rows.append((words, len(features), total // len(features) if features else 0))
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            columns = dict(zip(("n_words", "n_features", "weight"), numbers.T))
            return pa.record_batch({"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in columns.items()})

        return step

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return map_slices(rows, make, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def cutoff_bracket(rows: DataFrame, wanted: int, total: int, accuracy: int = 1000) -> tuple[int, int, int]:
    """Bounds of ``score`` that enclose the ``wanted``-th highest of ``total`` rows, and how many rows lie above them.

    The sketch is off by ``1 / accuracy`` of the rows at most, so its bracket
    holds few rows; exact counts decide, and widen it where it misses.
    """
    at, off = 1 - wanted / total, 2 / accuracy
    ends = F.percentile_approx("score", [max(0.0, at - off), min(1.0, at + off)], accuracy)
    low, high = rows.agg(ends).first()[0]
    while True:
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        span = max(high - low, 1)
        low, high = low - 2 * span * (reached < wanted), high + 2 * span * (above >= wanted)


def rank_highest(scored: DataFrame, eligible, percent: int, accuracy: int = 1000) -> DataFrame:
    """Add ``rank`` 1, 2, 3... to the ``percent`` of eligible rows with the highest ``score``, null to all others.

    Ties go to the smaller ``doc_id``, null last.
    """
    total = scored.where(eligible).count()
    wanted = total * percent // 100
    unranked = F.lit(None).cast("bigint")
    if not wanted:
        return scored.withColumn("rank", unranked)
    low, high, above = cutoff_bracket(scored.where(eligible), wanted, total, accuracy)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    first = assign_dense_ids(scored.where(eligible & (F.col("score") > high)), order, id_col="rank")
    inside = assign_dense_ids(
        scored.where(eligible & F.col("score").between(low, high)), order, offset=above, id_col="rank"
    ).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~eligible | (F.col("score") < low)).withColumn("rank", unranked)
    return first.unionByName(inside).unionByName(rest)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    buckets: int = 10_000,
    width: int = 1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, by likeness to ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns a row
    for each document: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, null where it is not drawn.  Null and empty texts
    have no features and weigh 0.  Noise depends on ``seed`` and ``doc_id`` alone,
    so repeated rows are drawn one after the other; null ids share one draw.
    Without a target all gains follow the corpus alone.
    """
    gains = bucket_gains(feature_counts(docs, buckets, width), feature_counts(target, buckets, width))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weigh(docs, gains, width).withColumn("score", F.col("weight") + noise), "scores")
    return rank_highest(scored, F.col("n_words") >= min_words, percent)
