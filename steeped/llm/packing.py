"""Pack token sequences of fixed capacity with little padding.

The plan is made over the histogram of lengths, not over documents: pieces of
one length are interchangeable, so best fit assigns whole runs of them to runs
of sequences.  Pieces then take the planned places by their rank among those of
equal length.  The plan's size depends on the capacity alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.llm.tokens import WordIds
from steeped.session import materialize

#: Words whose ids one task keeps, and bytes of text that it tokenizes at once.
CACHED_WORDS, SLICE = 350_000, 1 << 20
#: Pieces of one length that are ranked together; more are dealt out to several slices.
RANKED_TOGETHER = 1000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null
    or blank text gives one piece with the end id alone.
    """

    def make():
        words, end = WordIds(tokenizer, CACHED_WORDS), end_id.to_bytes(4, "little")

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                found = words.of_text(text) + end
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(found[at : at + 4 * capacity])
            words.trim()
            return pa.record_batch(
                {
                    "doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())),
                    "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

        return step

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(rows, make, schema, limit=SLICE)


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Returns runs of ``(length, first_rank, n, first_sequence, offset)``: the
    ``n`` pieces of this length from ``first_rank`` on go to consecutive
    sequences, all at the same offset.
    """
    runs, rooms, open_, sequences = [], [], {}, 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            for taken, bins in ((each, full), (left - full * each, 1)) if full < n else ((each, full),):
                if not taken or not bins:
                    continue
                for k in range(taken):
                    runs.append((length, rank, bins, first, capacity - room + k * length))
                    rank += bins
                leave(room - taken * length, first, bins)
                first, n, left = first + bins, n - bins, left - taken * bins
            leave(room, first, n)
    return runs


def place(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and an ``offset`` in as few sequences as best fit finds.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    keeps its other columns; repeated rows each get their own place.  An empty
    table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    histogram = pieces.groupBy("length").count()
    # One row for each length up to the capacity, whatever the number of documents.
    counts = {row["length"]: row["count"] for row in histogram.collect()}
    lengths = spark.createDataFrame(
        [(length, -(-n // RANKED_TOGETHER)) for length, n in counts.items()], "length bigint, _slices bigint"
    )
    plan = spark.createDataFrame(
        plan_places(counts, capacity),
        "length bigint, _first_rank bigint, _n bigint, _first_sequence bigint, _offset bigint",
    )
    sliced = pieces.join(F.broadcast(lengths), "length").withColumn(
        "_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_slices"))
    )
    ranked = sliced.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")) - 1
    )
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("length", "_slice")
        .agg(F.count("*").alias("_size"))
        .select("length", "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    )
    rank = F.col("_rank") + F.col("_before")
    placed = ranked.join(offsets, ["length", "_slice"]).withColumn("_rank", rank)
    fits = (F.col("_rank") >= F.col("_first_rank")) & (F.col("_rank") < F.col("_first_rank") + F.col("_n"))
    return (
        placed.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & fits)
        .withColumn("sequence_id", F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank"))
        .withColumn("offset", F.col("_offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and place their pieces, with ``ids_crc32``, a checksum of each piece's ids.

    The ids themselves are left behind, so that they are not shuffled; they are
    those of ``token_pieces`` for the same ``doc_id`` and ``piece``.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    return place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
