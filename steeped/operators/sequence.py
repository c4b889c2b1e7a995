"""Order-dependent operators that stay distributed: dense numbering, running sums, keyed picks.

A global ``row_number()`` or a window over one hot group puts every row of
that order into a single task.  These operators instead range-partition the
rows on the ordering, so each partition (a *slice*) holds a contiguous run of
the order and slices are balanced by sampling.  Per-slice counts or sums are a
table with one row per slice (and group), small enough to prefix-sum with a
window and join back.  The sliced rows are written as Parquet to the shared
checkpoint folder first, so slice ids and in-slice positions are fixed even if
an executor is lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steeped.functions.draws import keyed_draw
from steeped.operators.spread import spread, task_count
from steeped.session import materialize

SLICE = "_slice"
POSITION = "_pos"


def _sort_cols(order: Sequence[Column | str], nulls_last: bool) -> list[Column]:
    cols = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str):
            col = col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
        cols.append(col)
    return cols


def _slices(df: DataFrame, order: Sequence[Column | str], nulls_last: bool, slices: int | None) -> DataFrame:
    """Rows range-partitioned on ``order``, sorted in each slice, tagged with slice id and position."""
    spark = df.sparkSession
    # Counting the input's partitions would run all shuffles before this one, so the session's setting decides.
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_cols(order, nulls_last)
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(SLICE, F.spark_partition_id())
        .withColumn(POSITION, F.monotonically_increasing_id())
    )
    return materialize(tagged, "slices")


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    offset: int = 0,
    id_col: str = "dense_id",
    nulls_last: bool = True,
    slices: int | None = None,
    running: tuple[str, str] | None = None,
) -> DataFrame:
    """Number rows ``offset + 1, offset + 2, ...`` without gaps, following ``order``.

    The order should be total (end with a unique key) for the numbering to be
    reproducible; ties are numbered in an arbitrary but fixed order.  With
    ``running=(column, out)``, ``out`` is also set to the sum of ``column``
    over all earlier rows (for example, the first line id of each order).
    """
    sliced = _slices(df, order, nulls_last, slices)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(POSITION).alias("_first")]
    if running:
        aggs.append(F.sum(running[0]).alias("_sum"))
    counts = sliced.groupBy(SLICE).agg(*aggs)
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    cols = [SLICE, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")]
    if running:
        cols.append(F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_start"))
    starts = counts.select(*cols)
    numbered = sliced.join(F.broadcast(starts), SLICE).withColumn(
        id_col, (F.lit(offset) + F.col("_start") + (F.col(POSITION) - F.col("_first")) + F.lit(1)).cast("bigint")
    )
    if running:
        local = Window.partitionBy(SLICE).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1)
        numbered = numbered.withColumn(
            running[1], (F.col("_sum_start") + F.coalesce(F.sum(running[0]).over(local), F.lit(0))).cast("bigint")
        ).drop("_sum_start")
    return numbered.drop(SLICE, POSITION, "_first", "_start")


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out_col: str,
    include_current: bool = False,
    slices: int | None = None,
    out_type: str = "decimal(38,2)",
) -> DataFrame:
    """Per group, the sum of ``value`` over the rows before each row in ``order``.

    With ``include_current`` the row's own value is added.  A group larger
    than a slice is spread over several slices; each slice's partial sums get
    the totals of the group's earlier slices added back.
    """
    sliced = _slices(df, [*group, *order], True, slices)
    sort = _sort_cols(order, True)
    upto = Window.partitionBy(*group, SLICE).orderBy(*sort, POSITION)
    frame = upto.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    tasks = task_count(sliced)
    dealt = spread(sliced, *group, SLICE, tasks=tasks) if tasks else sliced
    local = dealt.withColumn("_local", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    totals = sliced.groupBy(*group, SLICE).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_slice_total"))
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *group, SLICE, F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_carry")
    )
    result = local.join(carried, [*group, SLICE]).withColumn(
        out_col, (F.col("_carry") + F.col("_local")).cast(out_type)
    )
    return result.drop(SLICE, POSITION, "_local", "_carry")


def take_until_target(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amount: str,
    target,
    slices: int | None = None,
) -> DataFrame:
    """Per group, keep rows while the sum of ``amount`` before them is below ``target``.

    The row that crosses the target is kept; adds ``running_before``.
    """
    with_before = running_total(df, group, order, amount, "running_before", False, slices)
    limit = F.lit(str(target)).cast("decimal(38,2)")
    return with_before.where(F.col("running_before") < limit)


def pick_one_per_group(df: DataFrame, group: Sequence[str], key: str, seed: int, purpose: str = "pick") -> DataFrame:
    """One row's ``key`` per group, drawn uniformly and reproducibly from ``seed``.

    Each row gets a keyed draw of (seed, group, key); the group keeps its
    smallest draw.  That is a plain aggregate, so a hot group is reduced
    map-side instead of being sorted in one task, and the choice does not
    depend on partitioning or row order.
    """
    draw = keyed_draw(seed, purpose, *group, key)
    best = F.min(F.struct(draw.alias("draw"), F.col(key).alias("key")))
    return df.groupBy(*group).agg(best.alias("_best")).select(*group, F.col("_best.key").alias(key))
