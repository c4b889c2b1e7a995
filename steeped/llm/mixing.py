"""Mix sources to target weights by drawing whole documents.

Each source gets a number of words from its weight and its size.  Its documents
are taken as many whole times as all of them are needed; the rest is a Pareto
order sample: documents are ranked by their random odds divided by their
inclusion odds, and taken in that order until the source's words are reached.
Long documents have better odds than short ones, since they teach a model more
context with each word.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.session import materialize

#: Ranks are summed in so many bins for each source, twice over, before single documents are compared.
BINS, LEVELS = 1024, 2


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the words of the whole text, 0 for a null one."""

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            sizes = [len(text.split()) if text else 0 for text in part.column("text").to_pylist()]
            columns = {"doc_id": part.column("doc_id"), "source": part.column("source")}
            return pa.record_batch(columns | {"size": pa.array(sizes, pa.int64())})

        return step

    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("binary").alias("text")
    )
    return map_slices(rows, make, "doc_id bigint, source string, size bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Split ``share`` times all words over the sources by weight, none above ``most`` times its own words.

    Sources take the weights in turn, in code point order with null last.  What
    a source cannot take goes to the others by weight.  Returns ``source``,
    ``source_size`` and ``target``, one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources are filled in the order in which a rising level reaches their limits.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below, above = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / F.sum("weight").over(above)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        # The level only falls behind the first source that stays below its limit, so that one has the largest.
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide the rows of all bins but the one in which a source's words run out.

    ``rows`` has ``group``, ``rank`` in [0, 1), ``size`` and ``rest``, the words
    that the group still takes.  Returns the decided rows with ``drawn``, and
    the others with ``rank`` and ``rest`` within their bin.
    """
    rows = rows.withColumn("bin", F.floor(F.col("rank") * BINS))
    order = Window.partitionBy("group").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (
        rows.groupBy("group", "bin")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("end", F.sum("words").over(order))
        .where(F.col("end") > F.col("rest"))
        .groupBy("group")
        .agg(F.min(F.struct("bin", (F.col("end") - F.col("words")).alias("before"))).alias("last"))
    )
    joined = rows.join(bins, "group", "left")
    inside = F.coalesce(F.col("bin") == F.col("last.bin"), F.lit(False))
    decided = joined.where(~inside).withColumn("drawn", F.coalesce(F.col("bin") < F.col("last.bin"), F.lit(True)))
    undecided = (
        joined.where(inside)
        .withColumn("rank", F.col("rank") * BINS - F.col("bin"))
        .withColumn("rest", F.col("rest") - F.col("last.before"))
    )
    return decided.drop("bin", "last"), undecided.drop("bin", "last")


def mix(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    favour: float = 0.5,
    half: int = 500,
) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (``doc_id``, ``source``, ``size``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken``, the words taken with repeats.  ``favour``, from 0
    up to but not 1, sets how much a document's chance of a further copy grows
    with its size; half of that growth is reached at ``half`` words.  The
    expected words of a source stay its target.  A source's taken words differ from its target by half a document at most.  Draws depend on
    ``seed``, ``doc_id`` and ``size``, so a rerun agrees; repeated rows are
    drawn together or at the edge of the sample in any order.  Documents
    without words, and null ids, are ordinary rows; null sources are one source.
    """
    sizes = materialize(sizes, "sizes")
    pull = F.col("size") / (F.col("size") + half)
    # Sums of whole numbers do not depend on the order of rows, so that a rerun agrees.
    pulls = sizes.groupBy(F.xxhash64("source").alias("group")).agg(
        F.sum(F.floor(1000 * F.col("size") * pull)).alias("pulled"), F.sum("size").alias("words")
    )
    targets = source_targets(sizes, weights, share, most).withColumn("group", F.xxhash64("source"))
    mean_pull = F.when(F.col("words") > 0, F.col("pulled") / F.col("words") / 1000).otherwise(0.0)
    targets = targets.join(pulls, "group").withColumn("mean_pull", mean_pull).drop("pulled", "words")
    targets = materialize(targets.withColumnRenamed("source", "_source"), "targets")
    odds = lambda p: p / (1 - p)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / F.lit(float(1 << 52))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("whole", F.floor(copies + 1e-12))
        .withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        # The mean by words of what is added is 0, and no chance leaves the range from 0 to 1.
        .withColumn("chance", F.col("chance") + favour * F.least("chance", 1 - F.col("chance")) * (pull - F.col("mean_pull")))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("pareto", odds(uniform) / odds(F.greatest("chance", F.lit(1e-12))))
        .withColumn("rank", F.col("pareto") / (1 + F.col("pareto")))
    )
    parts = []
    for _ in range(LEVELS):
        decided, rows = _split(rows)
        parts.append(decided)
        rows = materialize(rows, "undecided")
    order = Window.partitionBy("group").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("size").over(order) - F.col("size") / 2
    parts.append(rows.withColumn("drawn", middle < F.col("rest")))
    drawn = parts[0]
    for part in parts[1:]:
        drawn = drawn.unionByName(part)
    copies = F.col("whole") + F.when(F.col("drawn") & (F.col("chance") > 0), 1).otherwise(0)
    return drawn.withColumn("copies", copies.cast("bigint")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
