"""Bounded, reproducible samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many times the wanted rows the first cut keeps, so that chance leaves none short.
MARGIN = 1.5


def hashed_sample(df: DataFrame, key: Column, most: int, group: str | None = None) -> DataFrame:
    """About ``most`` to ``1.5 * most`` rows, of each value of ``group`` if given; all rows where there are fewer.

    Rows are chosen by the hash of ``key``, so a rerun takes the same ones.
    """
    place = (F.shiftrightunsigned(F.xxhash64(F.lit(91), key), 12) + 0.5) / F.lit(float(1 << 52))
    if group is None:
        return df.where(place < MARGIN * most / max(df.count(), 1))
    # One row for each label, of which a classifier has few.
    counts = {row[group]: row["count"] for row in df.groupBy(group).count().collect()}
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(group) == F.lit(value)) & (place < MARGIN * most / n))
    return df.where(wanted)
