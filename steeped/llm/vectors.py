"""Near-duplicate vectors by random projections.

In each pass, vectors of one label share a bucket if their products with some
random directions have the same signs, and all vectors of a bucket are compared.
The number of directions grows with the logarithm of the label's size, so that
buckets stay small, and the number of passes is what a pair that is only just
similar enough needs to meet.  A label that fits one bucket thus takes one pass.
Signs are taken of what is left of a vector without its label's mean, since a
direction that all share tells none apart.  Linked vectors are united into
groups; within a group every pair is then compared, in blocks, so that link
counts are whole however large a group is.  Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steeped.llm.components import connected
from steeped.session import materialize

#: Vectors of a bucket or group that one task compares with as many others.
BLOCK = 4096
#: Chance that all passes miss a pair that is only just similar enough, by which their number is chosen.
MISSED = 0.0005


def _unit(vectors: list[bytes], size: int) -> np.ndarray:
    """Vectors of ``size`` components, stored in single precision or double, at length one in double precision."""
    x = np.array([np.frombuffer(v, np.float32 if len(v) == 4 * size else np.float64) for v in vectors], np.float64)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are similar, worked out a strip at a time."""
    return np.concatenate([x[at : at + 512] @ y.T >= least for at in range(0, len(x), 512)])


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable vectors as bytes."""
    for batch in batches:
        kinds: dict[int, list[int]] = {}
        values = batch.column("vector").to_pylist()
        for i, x in enumerate(values):
            if x and None not in x:
                kinds.setdefault(len(x), []).append(i)
        for size, rows in kinds.items():
            x = np.array([values[i] for i in rows], np.float64)
            usable = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
            x, rows = x[usable], np.array(rows)[usable]
            # Scaling by a power of two keeps the squares of very small and large vectors finite, and all digits.
            x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])
            single = x.astype(np.float32)
            short = (single == x).all(axis=1)
            yield pa.record_batch(
                {
                    "row": batch.column("row").take(pa.array(rows, pa.int64())),
                    "label": batch.column("label").take(pa.array(rows, pa.int64())),
                    "size": pa.array(np.full(len(x), size, np.int32)),
                    "vector": pa.array([(v if fits else w).tobytes() for v, w, fits in zip(single, x, short)], pa.binary()),
                }
            )


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number and the sum of each batch's unit vectors by label and size."""
    for batch in batches:
        labels = batch.column("label").dictionary_encode()
        codes, sizes = labels.indices.to_numpy(), batch.column("size").to_numpy()
        vectors = batch.column("vector").to_pylist()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            rows = rows[np.argsort(codes[rows], kind="stable")]
            found, starts = np.unique(codes[rows], return_index=True)
            sums = np.add.reduceat(_unit([vectors[i] for i in rows], size), starts, axis=0)
            yield pa.record_batch(
                {
                    "label": labels.dictionary.take(pa.array(found)),
                    "size": pa.array(np.full(len(found), size, np.int32)),
                    "n": pa.array(np.diff(np.append(starts, len(rows))), pa.int64()),
                    "sums": pa.array(list(sums), pa.list_(pa.float64())),
                }
            )


def _passes_needed(bits: Column, shared: Column, least: float) -> Column:
    """How many passes of ``bits`` signs meet a pair of cosine ``least`` among vectors whose mean has the squared length ``shared``."""
    # Without the mean, distances stay and lengths shrink, so that similar vectors stand at a wider angle.
    cosine = 1 - (1 - least) / F.greatest(1 - shared, F.lit(1e-9))
    same_sign = 1 - F.acos(F.greatest(cosine, F.lit(0.0))) / np.pi
    meet = F.pow(same_sign, bits)
    return F.ceil(np.log(MISSED) / F.log(F.greatest(1 - meet, F.lit(MISSED))))


def _buckets(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector once for each of its label's ``passes``, with its bucket in the pass."""
    for batch in batches:
        sizes, passes, bits = (batch.column(name).to_numpy() for name in ("size", "passes", "bits"))
        vectors, centres = batch.column("vector").to_pylist(), batch.column("centre").to_pylist()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = _unit([vectors[i] for i in rows], size) - np.array([centres[i] for i in rows])
            for number in range(int(passes[rows].max())):
                more = passes[rows] > number
                directions = np.random.default_rng([seed, size, number]).standard_normal((size, int(bits[rows[more]].max())))
                signs = (x[more] @ directions > 0) @ (1 << np.arange(directions.shape[1], dtype=np.int64))
                part = batch.select(["row", "label", "size", "vector"]).take(pa.array(rows[more]))
                yield part.append_column("pass", pa.array(np.full(len(signs), number, np.int32))).append_column(
                    "bucket", pa.array(signs & ((1 << bits[rows[more]].astype(np.int64)) - 1))
                )


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks, ``low`` and ``high``, that holds its ``own`` of its group's ``blocks``."""
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    pairs = rows.withColumn("own", own).withColumn("other", F.explode(others))
    return pairs.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))


def _block_links(pdf: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that connect all similar vectors of two blocks, or of one.

    A row's links are left out if an earlier row has them too and shares the first of them.
    """
    x, ids = _unit(list(pdf["vector"]), pdf["size"].iloc[0]), pdf["row"].to_numpy()
    first = (pdf["own"] == pdf["low"].iloc[0]).to_numpy()
    second = first if first.all() else ~first
    linked = _linked(x[first], x[second], least)
    has = np.flatnonzero(linked.any(axis=1))
    near = linked[has].argmax(axis=1)
    earlier = linked[:, near].argmax(axis=0)
    more, other = np.nonzero(linked[has] & ~(linked[earlier] & (earlier < has)[:, None]))
    left, right = ids[first], ids[second]
    a = np.concatenate([left[has], left[has[more]]])
    return pd.DataFrame({"a": a, "b": np.concatenate([right[near], right[other]])})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, window: int = 2048, seed: int = 5) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``least`` or more.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Returns for each row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` of its group) and ``kept`` (whether it is that vector).
    Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing, nor do vectors of unequal length.
    Repeated rows are linked with each other.  A vector is compared with some
    ``window`` to twice as many others in each pass.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        F.col("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    label = dict(rows.dtypes)["label"]
    usable = materialize(
        rows.where("label is not null").mapInArrow(_usable, f"row bigint, label {label}, size int, vector binary"),
        "usable-vectors",
    )
    kind = ["label", "size", "digest"]
    digests = usable.select("row", "label", "size", F.md5("vector").alias("digest"))
    firsts = materialize(digests.groupBy(kind).agg(F.min("row").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    copies = digests.join(firsts, kind).select("row", "first", "copies")
    distinct = usable.join(firsts.select(F.col("first").alias("row"), "copies"), "row")

    sums = distinct.select("label", "size", "vector").mapInArrow(_sums, f"label {label}, size int, n bigint, sums array<double>")
    means = (
        sums.select("label", "size", "n", F.posexplode("sums").alias("at", "x"))
        .groupBy("label", "size", "at")
        .agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        .withColumn("x", F.col("x") / F.col("n"))
        .groupBy("label", "size")
        .agg(F.max("n").alias("n"), F.sum(F.col("x") ** 2).alias("shared"), F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("centre"))
        .withColumn("bits", F.floor(F.log2(F.greatest(F.col("n") / window, F.lit(1.0)))).cast("int"))
        .withColumn("passes", _passes_needed(F.col("bits"), F.col("shared"), least).cast("int"))
    )
    bucket = ["label", "size", "pass", "bucket"]
    placed = (
        distinct.join(materialize(means, "label-means"), ["label", "size"])
        .select("row", "label", "size", "vector", "centre", "bits", "passes")
        .mapInArrow(lambda batches: _buckets(batches, seed), f"row bigint, label {label}, size int, vector binary, pass int, bucket bigint")
    )
    # Buckets are uneven; large ones are compared in blocks.
    filled = materialize(placed.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "bucket-sizes")
    links = (
        _in_blocks(placed.join(filled, bucket))
        .groupBy(*bucket, "low", "high")
        .applyInPandas(lambda pdf: _block_links(pdf, least), "a bigint, b bigint")
    )
    groups = connected(links).withColumnRenamed("node", "row")

    members = materialize(distinct.select("row", "size", "vector", "copies").join(groups, "row"), "members")
    sizes = materialize(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "group-sizes")
    pairs = _in_blocks(members.join(sizes, "component"))

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
        x, first = _unit(list(pdf["vector"]), pdf["size"].iloc[0]), (pdf["own"] == low).to_numpy()
        n, found = pdf["copies"].to_numpy(), np.zeros(len(x), np.int64)
        if low == high:
            found += _linked(x, x, least) @ n - 1
        else:
            linked = _linked(x[first], x[~first], least)
            found[first], found[~first] = linked @ n[~first], n[first] @ linked
        return pd.DataFrame({"row": pdf["row"], "n": found})

    counts = pairs.groupBy("component", "low", "high").applyInPandas(count, "row bigint, n bigint")
    totals = counts.groupBy("row").agg(F.sum("n").alias("n_links"))
    found = groups.join(totals, "row").withColumnRenamed("row", "first")
    # A vector that is like no other still has its copies.
    grouped = copies.join(found, "first", "left").select(
        "row", F.coalesce("component", "first").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")
    )
    named = materialize(rows.select("row", "vec_id").join(grouped, "row", "left"), "grouped-rows")
    first = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return (
        named.join(first, "component", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
