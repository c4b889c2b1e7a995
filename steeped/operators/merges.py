"""Key-checked appends and merges of a batch into a table, as joins.

Parquet tables have no primary keys, ``MERGE`` or ``DELETE``.  These operators
express the same results with anti and semi joins: an upsert keeps the target
rows whose key the batch does not hold and adds the batch; an insert-missing
adds only unseen keys; a cascade delete removes children whose parent goes.
Batch validation runs as one aggregate job whose result has at most a few
rows, so nothing large reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BatchRejected(ValueError):
    """A batch broke a key rule; nothing was written."""

    def __init__(self, problems: dict[str, int]):
        self.problems = problems
        super().__init__(", ".join(f"{k}: {v}" for k, v in sorted(problems.items())))


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def held_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is in ``batch``.

    The batch is the side to broadcast when it is small, so that checking it
    against a long history only scans the history.
    """
    keys = list(keys)
    return target.join(batch.select(*keys).distinct(), keys, "left_semi")


def key_problems(batch: DataFrame, keys: Sequence[str], target: DataFrame | None = None) -> dict[str, int]:
    """Count batch rows with a NULL key, keys repeated in the batch and keys already in ``target``.

    Identical repeated rows count as repeats.  Returns only non-zero counts.
    """
    keys = list(keys)
    null_keys = batch.where(_any_null(keys)).select(F.lit("null_key").alias("problem"))
    keyed = batch.where(~_any_null(keys)).select(*keys)
    repeats = (
        keyed.groupBy(*keys).count().where(F.col("count") > 1).select(F.lit("repeated_key").alias("problem"))
    )
    parts = [null_keys, repeats]
    if target is not None:
        held = held_rows(target.select(*keys), keyed, keys)
        clashes = keyed.join(held, keys, "left_semi").select(F.lit("existing_key").alias("problem"))
        parts.append(clashes)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["problem"]: r["n"] for r in union.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows of the same key; new keys are added; the rest is kept.

    The caller checks that the batch holds each key once (``key_problems``).
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add batch rows whose key the target lacks; stored rows win.

    A key repeated in the batch is added once, with the smallest value of each
    other column.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    one_per_key = batch.groupBy(*keys).agg(*[F.min(c).alias(c) for c in others])
    new = one_per_key.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def cascade_delete(
    orders: DataFrame, lines: DataFrame, modifications: DataFrame, doomed_orders: DataFrame
) -> dict[str, DataFrame]:
    """Remove orders, every line of those orders and every modification of those lines.

    ``doomed_orders`` holds the ``order_id`` values to delete.  Orphans that
    were already there are kept.
    """
    doomed = doomed_orders.select("order_id").distinct()
    doomed_lines = lines.join(doomed, "order_id", "left_semi").select("order_item_id").distinct()
    return {
        "shop_orders": orders.join(doomed, "order_id", "left_anti").select(*orders.columns),
        "order_items": lines.join(doomed, "order_id", "left_anti").select(*lines.columns),
        "modifications": modifications.join(doomed_lines, "order_item_id", "left_anti").select(
            *modifications.columns
        ),
    }
