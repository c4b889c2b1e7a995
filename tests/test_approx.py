"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from steeped.jobs import reports as J
from steeped.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_error(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.order_day: (r.orders, r.median_value) for r in J.approx_median_order_value_by_day(spark, root).collect()}
    orders = read_table(spark, root, "shop_orders").where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    by_day = defaultdict(list)
    for r in orders.select(F.to_date("order_date").alias("d"), "total_amount").collect():
        by_day[r.d].append(r.total_amount)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n, median = got[day]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        band = math.ceil(0.01 * n)
        assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= band


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.year, r.month): r.distinct_products for r in J.approx_distinct_products_by_month(spark, root).collect()}
    lines = read_table(spark, root, "order_items").join(
        read_table(spark, root, "shop_orders").where(F.col("order_date").isNotNull()), "order_id"
    )
    exact = {
        (r.y, r.m): r.n
        for r in lines.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.countDistinct("product_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
