"""Large tables are shuffled into tasks of a bounded number of rows; small ones are left to adaptive execution."""

from __future__ import annotations

import pytest
from steeped.operators import spread as P
from steeped.operators.rollups import lines_by_order
from steeped.plans import  load
from steeped.plans import reports as R
from tests.fixtures import frames


def test_tasks_follow_the_largest_table(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert P.task_count(spark.range(100)) is None
    assert P.task_count(spark.range(100), spark.range(10 * (least + 5)), rows_per_task=10) == least + 5


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Tasks of one row, so that the tests' few rows count as a large table."""
    monkeypatch.setattr(P, "FEW_TASKS", 0)


def test_a_spread_shuffle_is_not_merged(spark, tiny_tasks):
    lines = frames(spark)["order_items"]
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df in (lines_by_order(lines, "quantity"), R.distinct_lines(lines)):
        df.collect()
        assert df.rdd.getNumPartitions() == least
