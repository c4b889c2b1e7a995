"""Near-duplicate texts by 64-bit similarity fingerprints.

Texts whose fingerprints differ in a few bits are linked.  Candidates come
from the pigeonring principle: put the 64 bits into four boxes of 16 on a
ring.  If two fingerprints differ in at most ``D`` bits, some box starts a
chain of consecutive boxes in which the first ``l`` boxes hold at most
``l * D / 4`` of the differences, for every ``l``.  With ``D`` of 3 the first
box is therefore equal, the first two hold one difference at most and the
first three hold two.  So one half of the second box and one third of the
third box are equal as well, which gives keys of 29 bits or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.llm.components import connected
from steeped.session import materialize

BOXES, BOX_BITS, MAX_BITS = 4, 16, 3
#: Fingerprints of one key that are compared in one group; larger keys are split into pairs of such blocks.
BLOCK = 4096
#: Parts of the third box (first bit, length) of which one is equal in any pair with two differences there.
THIRDS = ((0, 5), (5, 5), (10, 6))


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits that are set in over half of each group."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    counts = sizes[full]
    # A byte lane holds sums up to 255, so longer groups are added in chunks.
    chunks = -(-counts // 255)
    first = np.repeat(np.cumsum(counts) - counts, chunks)
    inner = np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts, groups = first + 255 * inner, np.cumsum(chunks) - chunks
    lanes, result = np.uint64(0x0101010101010101), np.zeros(len(full), np.uint64)
    for bit in range(8):
        part = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        sums = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), groups, axis=0)
        over = (2 * sums > counts[:, None]).astype(np.uint64)
        for byte in range(8):
            result |= over[:, byte] << np.uint64(8 * byte + bit)
    out[full] = result
    return out


def fingerprint_texts(texts: list[bytes | None], width: int = 3) -> np.ndarray:
    """Fingerprints of UTF-8 texts from the XXH64 hashes of their ``width``-word shingles."""
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = text.lower().split() if text else []
        if not words:
            continue
        if len(words) <= width:
            found = [digest(b" ".join(words), 42)]
        else:
            found = [digest(s, 42) for s in map(b" ".join, zip(*(words[k:] for k in range(width))))]
        sizes[i] = len(found)
        hashes += found
    return _majority(np.array(hashes, np.uint64), sizes)


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (bigint) of each row; a text without words has fingerprint zero."""

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            found = fingerprint_texts(part.column("text").to_pylist(), width).view(np.int64)
            return pa.record_batch({"doc_id": part.column("doc_id"), "fp": pa.array(found)})

        return step

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return map_slices(rows, make, "doc_id bigint, fp bigint")


def _candidate_keys(fp: F.Column) -> F.Column:
    """An array of 24 keys; any two fingerprints within three bits share one at least."""
    keys = []
    for start in range(BOXES):
        turned = F.shiftleft(fp, BOX_BITS * start)
        if start:
            turned = turned.bitwiseOR(F.shiftrightunsigned(fp, 64 - BOX_BITS * start))
        bits = lambda at, n, turned=turned: F.shiftrightunsigned(turned, 64 - at - n).bitwiseAND(F.lit((1 << n) - 1))
        for half in range(2):
            for third, (at, n) in enumerate(THIRDS):
                tag = (start * 2 + half) * 3 + third
                key = F.shiftleft(F.lit(tag).cast("bigint"), 30)
                key = key.bitwiseOR(F.shiftleft(bits(0, 16), 14)).bitwiseOR(F.shiftleft(bits(16 + 8 * half, 8), 6))
                keys.append(key.bitwiseOR(bits(32 + at, n)))
    return F.array(*keys)


def _chain_links(prints: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a group which the chain from box ``start`` connects.

    Each group is searched outwards from its first fingerprint, so it yields
    fewer links than it has members, however dense it is.
    """
    turn = lambda bits: ((bits >> (BOX_BITS * start)) | (bits << (64 - BOX_BITS * start))) & ((1 << 64) - 1)
    chain = [np.uint64(turn(((1 << (BOX_BITS * n)) - 1) << (64 - BOX_BITS * n))) for n in (2, 3, 4)]
    budgets = [n * MAX_BITS // BOXES for n in (2, 3, 4)]
    rest = prints
    while len(rest) > 1:
        seed, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(edge), 64):
                open_ = np.flatnonzero(~near)
                differ = edge[at : at + 64, None] ^ rest[open_]
                row, column = np.nonzero(np.bitwise_count(differ & chain[0]) <= budgets[0])
                for mask, budget in zip(chain[1:], budgets[1:]):
                    keep = np.bitwise_count(differ[row, column] & mask) <= budget
                    row, column = row[keep], column[keep]
                near[open_[column]] = True
            edge, rest = rest[near], rest[~near]
            if len(edge):
                yield np.full(len(edge), seed), edge


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal ``key`` and ``pair``; the rows come sorted by these."""

    def ends(keys, pairs, prints, last):
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(pairs) != 0)) + 1
        bounds = np.concatenate([[0], cuts, [len(keys)]]) if last else np.concatenate([[0], cuts])
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for i in np.flatnonzero(np.diff(bounds) > 1):
            members = np.unique(prints[bounds[i] : bounds[i + 1]])
            for left, right in _chain_links(members, int(keys[bounds[i]] >> 30) // 6):
                a.append(left)
                b.append(right)
        left, right = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        return pa.record_batch({"a": pa.array(left), "b": pa.array(right)}), int(bounds[-1])

    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        kept = [np.concatenate([old, x.view(old.dtype)]) for old, x in zip(kept, new)]
        if len(kept[0]):
            found, done = ends(*kept, last=False)
            kept = [x[done:] for x in kept]
            yield found
    if len(kept[0]):
        yield ends(*kept, last=True)[0]


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` within three bits of each other.

    A pair within three bits is always connected, directly or through others;
    not every such pair is listed.
    """
    keys = prints.select("fp", F.explode(_candidate_keys(F.col("fp"))).alias("key"))
    large = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "large-keys")
    # A key with many fingerprints is dealt out as pairs of blocks: each block meets every other one once.
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pair = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least(other, F.col("own")) * F.col("blocks") + F.greatest(other, F.col("own")),
    )
    dealt = (
        keys.join(large, "key", "left")
        .withColumn("blocks", blocks.cast("bigint"))
        .withColumn("own", own)
        .select("key", F.explode(pair).alias("pair"), "fp")
    )
    return (
        dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(_group_links, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose fingerprints are linked within three bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows each give a
    row; a row without ``doc_id`` keeps its group but never names it.  Other
    columns are ignored.
    """
    prints = materialize(fingerprints(docs, width), "fingerprints")
    first = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(near_links(first.select("fp"))).withColumnRenamed("node", "fp")
    grouped = first.join(roots, "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(grouped.select("fp", "root").join(names, "root").select("fp", "component_id"), "groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
