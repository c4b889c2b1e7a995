"""Shuffles whose tasks hold a bounded number of rows, however large the table is.

Adaptive execution merges shuffle partitions by their compressed size.  Narrow
rows of ids compress so well that a merged partition can take some forty times
its size in memory once it is sorted or hashed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
# Tables of fewer tasks than this are left to adaptive execution.
FEW_TASKS = 8


def task_count(*tables: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Shuffle partitions for the largest of ``tables`` at about ``rows_per_task`` each, or None if there are few.

    Counting a stored table reads only its files' footers.  The session's own
    number is the least, so that a join takes this side's partitions for both.
    """
    needed = math.ceil(max(rows.count() for rows in tables) / rows_per_task)
    if needed <= FEW_TASKS:
        return None
    return max(needed, int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` hash-partitioned on ``keys`` into ``tasks`` (by default as many as their number asks for)."""
    tasks = tasks or task_count(rows)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
