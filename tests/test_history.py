"""Jobs over the stored history: faults spread to linked rows, and dates are stored apart."""

from __future__ import annotations

import glob
import os
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.jobs import history as J
from steeped.plans import history as H
from steeped.sources.tables import read_table
from tests.conftest import data_dir
from tests.fixtures import ROWS, ts, write_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    assert_same(J.quarantine_history(spark, root), root, H.QUARANTINE_HISTORY_SQL)


def test_a_rejected_employee_takes_orders_lines_and_modifications_along(spark, scratch):
    rows = dict(ROWS)
    rows["employees"] = [(1, "E1", "cashier"), *ROWS["employees"][1:]]
    rows["order_items"] = [*ROWS["order_items"], ROWS["order_items"][5], (9, 99, 1, 1, D("1.00"))]
    root = write_root(spark, os.path.join(scratch, "shop"), rows)
    found = {(r.table_name, r.row_id): r.reason for r in J.quarantine_history(spark, root, f"{scratch}/out").collect()}
    assert found == {
        ("employees", 1): "bad_enum",
        ("shop_orders", 1): "rejected_parent",
        ("shop_orders", 2): "rejected_parent",
        ("order_items", 1): "rejected_parent",
        ("order_items", 2): "rejected_parent",
        ("order_items", 3): "rejected_parent",
        ("order_items", 9): "missing_parent",
        ("modifications", 1): "rejected_parent",
    }
    accepted = {name: read_table(spark, f"{scratch}/out/accepted", name).count() for name in S.MODEL_TABLES}
    assert (accepted["employees"], accepted["shop_orders"], accepted["order_items"], accepted["modifications"]) == (3, 3, 3, 1)
    assert read_table(spark, root, "order_items").count() == 8
    rejected = spark.read.parquet(f"{scratch}/out/quarantine/order_items.parquet")
    assert rejected.columns == [*S.ORDER_ITEMS.fieldNames(), "reason"] and rejected.count() == 4


def test_sales_by_day_keep_every_row_and_read_only_the_days_asked_for(spark, scratch):
    rows = dict(ROWS)
    rows["order_items"] = [*ROWS["order_items"], ROWS["order_items"][0], (9, 99, 1, 1, D("1.00"))]
    root = write_root(spark, os.path.join(scratch, "shop"), rows)
    out = f"{scratch}/days"
    assert_same(J.partition_sales_history(spark, root, out), root, H.DAILY_CONTENTS_SQL)
    day = date(2024, 9, 26)
    lines = J.read_days(spark, out, "order_items", day, day)
    assert lines.count() == 4
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_day" in plan
    before = set(glob.glob(f"{out}/*/*/*.parquet"))
    batch = (
        spark.createDataFrame([(50, ts("2024-09-26 09:00:00"), D("2.00"), 1)], S.SHOP_ORDERS),
        spark.createDataFrame([(50, 50, 4, 2, D("1.00"))], S.ORDER_ITEMS),
    )
    J.add_batch_by_day(*batch, out)
    assert before < set(glob.glob(f"{out}/*/*/*.parquet"))
    assert J.read_days(spark, out, "order_items", day, day).count() == 5
    assert J.read_days(spark, out, "shop_orders").where(F.col("order_id") == 50).first().order_day == day
