"""Reports and operators on the hand-sized shop, with results (and order) worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators import merges, rollups, sequence
from steeped.plans import reports as R
from tests.fixtures import frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_headline_counts(t):
    assert rows(R.total_orders(t["shop_orders"])) == [(5,)]
    assert rows(R.total_revenue(t["shop_orders"])) == [(D("49.50"),)]
    assert rows(R.total_products(t["products"])) == [(4,)]


def test_empty_tables(spark):
    orders = spark.createDataFrame([], S.SHOP_ORDERS)
    assert rows(R.total_orders(orders)) == [(0,)]
    assert rows(R.total_revenue(orders)) == [(None,)]
    assert rows(R.orders_by_week(orders)) == []
    assert rows(R.peak_sales_days(orders)) == []


def test_out_of_stock_lists_exact_zero_only(t):
    assert rows(R.out_of_stock(t["inventory"])) == [(1, "plum", D("0.0")), (4, "lid", D("0.0"))]


def test_calendar_reports(t):
    o = t["shop_orders"]
    assert rows(R.orders_by_week(o)) == [(1, 1), (39, 3), (52, 1)]
    assert rows(R.orders_by_month(o)) == [(9, 3), (12, 2)]
    assert rows(R.revenue_by_hour(o)) == [(7, D("22.00")), (10, D("22.50")), (20, D("5.00"))]
    assert rows(R.peak_sales_days(o)) == [(26, D("27.00")), (29, D("12.00")), (30, D("10.50"))]
    assert rows(R.avg_order_value_by_day(o)) == [
        (date(2024, 9, 26), 9.5),
        (date(2024, 12, 29), 12.0),
        (date(2024, 12, 30), 10.5),
        (date(2025, 9, 26), 8.0),
    ]
    assert rows(R.sales_by_weekday(o)) == [
        (1, "Mon", 1, D("10.50")),
        (4, "Thu", 2, D("19.00")),
        (5, "Fri", 1, D("8.00")),
        (7, "Sun", 1, D("12.00")),
    ]


def test_product_and_ingredient_reports(t):
    assert rows(R.recipe_size(t["product_recipe"])) == [(1, 2), (2, 2), (3, 1)]
    assert rows(R.top_products_by_units(t["order_items"], t["products"])) == [
        (2, "fig green tea", 6),
        (1, "plum milk tea", 3),
        (3, "plum milk tea", 2),
    ]
    assert rows(R.top_products_by_revenue(t["order_items"], t["products"])) == [
        (2, "fig green tea", D("22.50")),
        (1, "plum milk tea", D("15.00")),
        (3, "plum milk tea", D("12.00")),
    ]
    assert rows(R.top_ingredients(t["order_items"], t["product_recipe"], t["inventory"])) == [
        (3, "cup", D("9.0")),
        (1, "plum", D("7.0")),
        (2, "Fig", D("3.0")),
    ]
    assert rows(R.unsold_products(t["products"], t["order_items"])) == [(4, "water", D("1.00"))]
    assert rows(R.products_without_recipe(t["products"], t["product_recipe"])) == [(4, "water", D("1.00"))]
    assert rows(R.duplicate_product_names(t["products"])) == [("plum milk tea", 2, 1)]
    assert rows(R.price_deviation_lines(t["order_items"], t["products"])) == [
        (5, 2, D("4.00"), D("3.50"), D("-0.50"))
    ]


def test_stock_after_sales_flags_shortfalls(t):
    got = rows(R.stock_after_sales(t["inventory"], t["product_recipe"], t["order_items"]))
    assert got == [
        (1, "plum", D("0.0"), D("7.0"), D("-7.0"), True),
        (2, "Fig", D("3.5"), D("3.0"), D("0.5"), False),
        (3, "cup", D("-1.0"), D("9.0"), D("-10.0"), True),
        (4, "lid", D("0.0"), D("0.0"), D("0.0"), False),
    ]


def test_cashier_reports(t):
    assert rows(R.cashier_performance(t["shop_orders"], t["employees"])) == [
        (2, "Cashier", 2, D("20.00")),
        (1, "Cashier", 2, D("19.00")),
    ]
    assert rows(R.low_revenue_cashiers(t["shop_orders"], t["employees"], "20")) == [(1, "Cashier", 2, D("19.00"))]
    assert rows(R.cashier_roster_check(t["shop_orders"])) == []


def test_top_k_breaks_ties_by_smaller_id(spark):
    products = spark.createDataFrame([(i, f"p{i}", D("1.00")) for i in range(12, 0, -1)], S.PRODUCTS)
    lines = spark.createDataFrame([(i, i, i, 1, D("1.00")) for i in range(1, 13)], S.ORDER_ITEMS)
    top = rows(R.top_products_by_units(lines, products))
    assert [r[0] for r in top] == list(range(1, 11))


def test_order_totals_and_high_water_marks(t):
    assert sorted(rows(rollups.order_totals(t["order_items"]))) == [
        (1, D("14.00")),
        (2, D("5.00")),
        (3, D("12.00")),
        (4, D("10.50")),
        (5, D("8.00")),
    ]
    marks = rows(rollups.key_high_water_marks(t["products"], t["shop_orders"], t["order_items"]))
    assert marks == [("products", 4), ("shop_orders", 5), ("order_items", 6)]


def test_high_water_marks_of_empty_tables(spark):
    empty = {n: spark.createDataFrame([], S.TABLES[n]) for n in ("products", "shop_orders", "order_items")}
    marks = rows(rollups.key_high_water_marks(empty["products"], empty["shop_orders"], empty["order_items"]))
    assert [m[1] for m in marks] == [0, 0, 0]


def test_upsert_and_insert_missing(spark, t):
    batch = spark.createDataFrame([(2, "fig green tea", D("4.50")), (5, "new", D("2.00"))], S.PRODUCTS)
    merged = sorted(rows(merges.upsert(t["products"], batch, ["product_id"])))
    assert len(merged) == 5 and merged[1] == (2, "fig green tea", D("4.50")) and merged[4] == (5, "new", D("2.00"))
    repeated = batch.unionByName(batch)
    assert merges.key_problems(repeated, ["product_id"]) == {"repeated_key": 2}
    recipes = spark.createDataFrame([(2, 2, D("9.0")), (4, 3, D("1.0")), (4, 3, D("2.0"))], S.PRODUCT_RECIPE)
    added = sorted(rows(merges.insert_missing(t["product_recipe"], recipes, ["product_id", "ingredient_id"])))
    assert (2, 2, D("0.5")) in added and (4, 3, D("1.0")) in added and len(added) == 6


def test_cascade_delete(spark, t):
    doomed = spark.createDataFrame([(1,)], "order_id bigint")
    kept = merges.cascade_delete(t["shop_orders"], t["order_items"], t["modifications"], doomed)
    assert sorted(r[0] for r in kept["shop_orders"].collect()) == [2, 3, 4, 5]
    assert sorted(r[0] for r in kept["order_items"].collect()) == [3, 4, 5, 6]
    assert [r[0] for r in kept["modifications"].collect()] == [2]


@pytest.mark.parametrize("target,kept", [("8", 2), ("9", 3)])
def test_take_until_target_keeps_crossing_row(spark, target, kept):
    df = spark.createDataFrame([("d", i, D("4.00")) for i in (1, 2, 3)], "g string, k int, amount decimal(10,2)")
    out = sequence.take_until_target(df, ["g"], ["k"], "amount", target)
    assert out.count() == kept


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("v"))
    a = sequence.assign_dense_ids(df.repartition(3), ["k"], offset=10, slices=5)
    b = sequence.assign_dense_ids(df.repartition(11), ["k"], offset=10, slices=2)
    assert a.agg(F.min("dense_id"), F.max("dense_id"), F.countDistinct("dense_id")).first() == (11, 5010, 5000)
    assert a.where(F.col("dense_id") != F.col("k") + 11).count() == 0
    assert a.exceptAll(b).count() == 0


def test_running_total_spans_slices_of_one_hot_group(spark):
    df = spark.range(1, 2001).select(F.lit("hot").alias("g"), F.col("id").alias("k"), F.lit(1).cast("decimal(10,2)").alias("v"))
    out = sequence.running_total(df, ["g"], ["k"], "v", "before", slices=7)
    assert out.where(F.col("before") != (F.col("k") - 1)).count() == 0


def test_pick_one_per_group_is_reproducible(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), F.col("id").alias("k"))
    a = rows(sequence.pick_one_per_group(df.repartition(2), ["g"], "k", seed=5).orderBy("g"))
    b = rows(sequence.pick_one_per_group(df.repartition(9), ["g"], "k", seed=5).orderBy("g"))
    c = rows(sequence.pick_one_per_group(df, ["g"], "k", seed=6).orderBy("g"))
    assert a == b and a != c and all(k % 7 == g for g, k in a)


def test_pairs_of_a_hot_order_are_counted_exactly(spark):
    from itertools import combinations

    # One invented order holds 60 distinct products (split in parts of 7); small orders share a few of them.
    rows = [(i, 1, p, 1, D("1.00")) for i, p in enumerate(range(1, 61))]
    rows += [(1000 + i, 2 + i % 5, 1 + (i * 7) % 13, 1, D("1.00")) for i in range(40)]
    lines = spark.createDataFrame(rows, S.ORDER_ITEMS)
    baskets: dict[int, set[int]] = {}
    for _, o, p, _, _ in rows:
        baskets.setdefault(o, set()).add(p)
    counts: dict[tuple[int, int], int] = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            counts[pair] = counts.get(pair, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    got = [((r.product_a, r.product_b), r.orders) for r in R.top_product_pairs(lines, k=25, hot_basket=7).collect()]
    assert got == expected
    assert R.top_product_pairs(lines, k=10**6, hot_basket=7).count() == len(counts)


def test_reports_without_their_key_keep_the_measures_in_order(t):
    assert rows(R.orders_by_week(t["shop_orders"], with_key=False)) == [(1,), (3,), (1,)]
    assert rows(R.peak_sales_days(t["shop_orders"], with_key=False)) == [(D("27.00"),), (D("12.00"),), (D("10.50"),)]
    assert R.recipe_size(t["product_recipe"], with_key=False).columns == ["ingredient_count"]
    assert R.revenue_by_hour(t["shop_orders"], with_key=False).columns == ["revenue"]
    assert R.orders_by_month(t["shop_orders"], with_key=False).columns == ["orders"]
