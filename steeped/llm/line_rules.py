"""Quality rules for texts, with lines that many documents of a host share.

Menus, notices and licence lines recur across a host's documents.  Lines are
normalised and hashed, the distinct documents of each host that hold a line are
counted, and lines above a limit are removed.  A document with too little left
is rejected.
"""

from __future__ import annotations

from itertools import count
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.session import materialize

SPACE = b" \t\n\r\x0b\x0c"
#: Bytes that start no character: spaces do not count as part of words, the others continue a character.
NOT_A_CHARACTER = SPACE + bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"


def repeated_words(numbers: np.ndarray, width: int = 3) -> int:
    """How many words lie in a run of ``width`` words that the text holds twice or more."""
    if len(numbers) <= width:
        return 0
    runs = numbers[: len(numbers) - width + 1]
    for k in range(1, width):
        runs = runs * (int(numbers.max()) + 1) + numbers[k : len(numbers) - width + 1 + k]
        if k < width - 1 and int(runs.max()) >= 1 << 40:
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(numbers), bool)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def line_key(line: bytes) -> int:
    """Hash of a line without regard to letter case and white space, as a signed integer."""
    key = xxhash.xxh64_intdigest(b" ".join(line.lower().split()))
    return key - (1 << 64) if key >> 63 else key


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each whole text, with its distinct lines and their words.

    ``same`` is a hash of the text, ``lines`` has ``key`` and ``words`` of each distinct line.
    """

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, keys, sizes, offsets = [], [], [], [0]
            numbers: dict[bytes, int] = defaultdict(count().__next__)
            for text in part.column("text").to_pylist():
                text = text or b""
                words = text.split()
                lines = [x for x in text.split(b"\n") if x.strip()]
                found: dict[int, int] = {}
                for line in lines:
                    key = line_key(line)
                    found[key] = found.get(key, 0) + len(line.split())
                keys += found.keys()
                sizes += found.values()
                offsets.append(len(keys))
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                rows.append(
                    (
                        len(words),
                        len(text.translate(None, NOT_A_CHARACTER)),
                        len(text) - len(text.translate(None, SYMBOLS)),
                        len(lines) - len(set(lines)),
                        repeated_words(ids),
                        xxhash.xxh64_intdigest(text) >> 1,
                    )
                )
            columns = np.array(rows, np.int64).reshape(-1, 6)
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "same")
            lines = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], ["key", "words"])
            return pa.record_batch(
                {"doc_id": part.column("doc_id"), "source": part.column("source")}
                | {name: pa.array(columns[:, k]) for k, name in enumerate(names)}
                | {"lines": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)}
            )

        return step

    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("binary").alias("text")
    )
    return map_slices(
        rows,
        make,
        "doc_id bigint, source string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, same bigint, lines array<struct<key bigint, words bigint>>",
    )


def common_lines(measures: DataFrame, most: int = 10, share: float = 0.01) -> DataFrame:
    """The lines that too many different texts of a host hold: ``host`` and ``key``.

    Too many are more than ``most`` texts and more than ``share`` of the host's
    texts, so that ordinary short lines stay allowed as a host grows.  Copies of
    one text count once, so a text that is merely copied keeps its lines.
    """
    host = F.coalesce("source", F.lit("")).alias("host")
    lines = measures.select(host, "same", F.explode("lines.key").alias("key"))
    texts = lines.groupBy("host", "key", "same").agg(F.lit(1).alias("one"))
    frequent = texts.groupBy("host", "key").agg(F.count("*").alias("texts")).where(F.col("texts") > most)
    hosts = measures.select(host, "same").distinct().groupBy("host").agg(F.count("*").alias("of"))
    return frequent.join(hosts, "host").where(F.col("texts") > share * F.col("of")).select("host", "key")


def judge(
    docs: DataFrame, most: int = 10, least_left: float = 0.5, least_words: int = 50, share: float = 0.01
) -> DataFrame:
    """Apply the rules to the rows of ``docs`` (``doc_id``, ``text``, ``source`` as the host).

    ``base_failed`` marks texts under ``least_words`` words or with over half of
    their words in repeated three-word runs.  ``n_left`` is the number of words
    outside common lines; a document is ``kept`` if its base rules hold and at
    least ``least_left`` of its words are left.  Null texts have no words; a null
    source is the host without a name; repeated rows each get their row.
    """
    measures = materialize(text_measures(docs).withColumn("row", F.monotonically_increasing_id()), "measures")
    common = materialize(common_lines(measures, most, share), "common-lines")
    lines = measures.select("row", F.coalesce("source", F.lit("")).alias("host"), F.inline("lines"))
    removed = lines.join(common, ["host", "key"]).groupBy("row").agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measures.join(removed, "row", "left")
        .withColumn("n_left", F.col("n_words") - F.coalesce("removed", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_left") >= least_left * F.col("n_words")))
        .drop("row", "same", "lines", "removed", "source")
    )


def without_common_lines(docs: DataFrame, most: int = 10, share: float = 0.01) -> DataFrame:
    """``doc_id``, ``source`` and each whole ``text`` without the lines that its host repeats.

    A null text, and one of which no line is left, becomes empty; repeated rows each get their row.
    """
    common = materialize(common_lines(materialize(text_measures(docs), "measures"), most, share), "common-lines")
    rows = docs.select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id())
    key = F.udf(lambda line: line_key(line.encode()), "bigint")
    lines = rows.select("row", F.coalesce("source", F.lit("")).alias("host"), F.posexplode(F.split("text", "\n")))
    kept = lines.withColumn("key", key("col")).join(common, ["host", "key"], "left_anti")
    texts = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "col"))).alias("kept"))
    return rows.drop("text").join(texts, "row", "left").select(
        "doc_id", "source", F.coalesce(F.array_join("kept.col", "\n"), F.lit("")).alias("text")
    )
