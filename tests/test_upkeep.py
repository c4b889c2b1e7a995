"""Jobs that keep stored tables in order: merged ingredients, menus matched by name, the sales summary."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from steeped import schema as S
from steeped.jobs import summary as SJ
from steeped.plans import summary as P
from steeped.sources.tables import read_table
from tests.conftest import data_dir
from tests.fixtures import ROWS, frames, ts
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_summary_matches_one_computed_anew(spark, folder):
    root = os.path.join(data_dir(), folder)
    assert_same(SJ.refresh_sales_summary(spark, root), root, P.SALES_SUMMARY_SQL, ordered=True)


def test_a_repeated_batch_counts_once_and_brings_waiting_lines(spark, scratch):
    rows = dict(ROWS)
    # A copy of a line, and two lines stored before their order 50.
    rows["order_items"] = [*ROWS["order_items"], ROWS["order_items"][0], (9, 50, 1, 1, D("5.00")), (10, 50, 2, 1, D("4.00"))]
    stored = frames(spark, rows)
    SJ.store_summary(stored["shop_orders"], stored["order_items"], scratch)
    before = SJ.read_summary(spark, scratch).collect()
    assert tuple(before[0])[1:] == (1, 2, 5, D("25.00"), False)
    orders = spark.createDataFrame([(50, ts("2024-09-26 09:00:00"), D("2.00"))], S.STAGED_ORDERS)
    lines = spark.createDataFrame([(50, 50, 1, 2, D("1.00"))], S.ORDER_ITEMS)
    for _ in range(2):
        name = SJ.add_batch(orders, lines, scratch)
        after = SJ.read_summary(spark, scratch, name).collect()
        assert [tuple(r)[1:] for r in after[:2]] == [(1, 3, 8, D("32.00"), True), (2, 2, 2, D("8.00"), False)]
        assert after[2:] == before[2:]
    # An empty batch changes nothing.
    SJ.add_batch(orders.limit(0), lines.limit(0), scratch)
    assert SJ.read_summary(spark, scratch, name).collect() == after
