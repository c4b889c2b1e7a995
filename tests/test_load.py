"""Base and batch loads on a small invented shop: accepted, rejected and resumed."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.jobs import load as J
from steeped.operators.merges import BatchRejected
from steeped.plans import load as L
from steeped.plans import menu as M
from steeped.sources.tables import read_table
from tests.fixtures import ROWS, write_root


def count(spark, root, name):
    return read_table(spark, root, name).count()


def menu(spark, rows):
    return spark.createDataFrame(rows, S.MENU_ROWS)


def batch(spark, orders, lines):
    return spark.createDataFrame(orders, S.STAGED_ORDERS), spark.createDataFrame(lines, S.ORDER_ITEMS)


GOOD_MENU = [
    (1, "plum milk tea", "$5.50", "PLUM", "milk"),
    (2, "fig green tea", "4.00", "fig", "green"),
    (3, "plum milk tea", "6.00", "plum", None),
    (4, "water", "1.00", None, None),
    (5, "lid tea", "$2.00", "lid", "oolong"),
]
GOOD_ORDERS = [(10, datetime(2025, 10, 1, 9, 0), D("5.50")), (11, datetime(2025, 10, 1, 10, 0), D("2.00"))]
GOOD_LINES = [(20, 10, 1, 1, D("5.50")), (21, 11, 5, 1, D("2.00"))]


def test_base_load_all_or_nothing(spark, scratch):
    base = write_root(spark, os.path.join(scratch, "base"))
    report = {r.table_name: (r.violations, r.rows_written) for r in J.load_base_data(spark, base, os.path.join(scratch, "wh")).collect()}
    assert report == {"employees": (0, 4), "products": (0, 4), "inventory": (0, 4), "product_recipe": (0, 5)}
    rows = {k: list(v) for k, v in ROWS.items()}
    rows["employees"] = rows["employees"] + [(9, "E9", "CASHIER")]
    bad = write_root(spark, os.path.join(scratch, "bad"), rows)
    report = {r.table_name: (r.violations, r.rows_written) for r in J.load_base_data(spark, bad, os.path.join(scratch, "wh2")).collect()}
    assert report["employees"] == (1, 0) and all(v[1] == 0 for v in report.values())
    assert not os.path.exists(os.path.join(scratch, "wh2", "products.parquet"))


def test_reset_reports_counts_and_survives_bad_base(spark, scratch):
    rows = {k: list(v) for k, v in ROWS.items()}
    rows["product_recipe"] = rows["product_recipe"] + [(1, 99, D("1.0"))]
    bad = write_root(spark, os.path.join(scratch, "bad"), rows)
    counts = {r.table_name: r.row_count for r in J.reset_database(spark, bad, os.path.join(scratch, "wh")).collect()}
    assert set(counts) == set(S.MODEL_TABLES) and set(counts.values()) == {0}
    good = write_root(spark, os.path.join(scratch, "good"))
    wh = os.path.join(scratch, "wh")
    first = sorted(tuple(r) for r in J.reset_database(spark, good, wh).collect())
    again = sorted(tuple(r) for r in J.reset_database(spark, good, wh).collect())
    assert first == again and dict(first)["product_recipe"] == 5 and dict(first)["shop_orders"] == 0


def test_sales_batch_accepted(spark, scratch):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    orders, lines = batch(spark, GOOD_ORDERS, GOOD_LINES)
    report = {r.table_name: (r.batch_accepted, r.rows_added) for r in J.load_sales_batch(spark, wh, menu(spark, GOOD_MENU), orders, lines).collect()}
    assert report == {"products": (True, 1), "product_recipe": (True, 1), "shop_orders": (True, 2), "order_items": (True, 2)}
    products = {r.product_id: (r.product_name, r.unit_price) for r in read_table(spark, wh, "products").collect()}
    assert products[1] == ("plum milk tea", D("5.50")) and products[5] == ("lid tea", D("2.00"))
    loaded = read_table(spark, wh, "shop_orders").where(F.col("order_id") >= 10).collect()
    assert len({r.employee_id for r in loaded}) == 1 and loaded[0].employee_id in (1, 2, 4)
    assert count(spark, wh, "order_items") == 8
    marks = {r.table_name: r.max_id for r in spark.read.parquet(f"{wh}/key_high_water_marks.parquet").collect()}
    assert marks == {"products": 5, "shop_orders": 11, "order_items": 21}


@pytest.mark.parametrize(
    "orders,lines,menu_rows",
    [
        (GOOD_ORDERS + [GOOD_ORDERS[0]], GOOD_LINES, GOOD_MENU),  # an identical repeat
        ([(1, datetime(2025, 10, 1), D("1.00"))], [(22, 1, 1, 1, D("1.00"))], GOOD_MENU),  # an existing id
        (GOOD_ORDERS, GOOD_LINES + [(23, 99, 1, 1, D("1.00"))], GOOD_MENU),  # a line without its order
        (GOOD_ORDERS, GOOD_LINES + [(23, 10, 42, 1, D("1.00"))], GOOD_MENU),  # an unknown product
        (GOOD_ORDERS + [(12, None, D("1.00"))], GOOD_LINES, GOOD_MENU),  # a NULL date
        (GOOD_ORDERS, GOOD_LINES, GOOD_MENU + [(6, "x", "free", None, None)]),  # a bad menu price
    ],
)
def test_sales_batch_rejected_changes_nothing(spark, scratch, orders, lines, menu_rows):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    before = {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    o, li = batch(spark, orders, lines)
    report = J.load_sales_batch(spark, wh, menu(spark, menu_rows), o, li).collect()
    assert all(not r.batch_accepted and r.rows_added == 0 for r in report)
    after = {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    assert before == after


def test_no_cashier_rejects_batch(spark, scratch):
    rows = {k: list(v) for k, v in ROWS.items()}
    rows["employees"] = [(3, "E3", "Manager")]
    rows["shop_orders"] = [r[:3] + (3,) for r in rows["shop_orders"]]
    wh = write_root(spark, os.path.join(scratch, "wh"), rows)
    o, li = batch(spark, GOOD_ORDERS, GOOD_LINES)
    assert not J.load_sales_batch(spark, wh, menu(spark, GOOD_MENU), o, li).first().batch_accepted
    with pytest.raises(L.NoCashier):
        L.assign_daily_cashier(o, spark.createDataFrame(rows["employees"], S.EMPLOYEES)).collect()


def test_resume_finishes_without_repeats(spark, scratch):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    o, li = batch(spark, GOOD_ORDERS, GOOD_LINES)
    employees = read_table(spark, wh, "employees")
    # The first attempt stored the menu's products and one order before it stopped.
    spark.createDataFrame([(5, "lid tea", D("2.00"))], S.PRODUCTS).write.mode("append").parquet(f"{wh}/products.parquet")
    half = L.assign_daily_cashier(o.where("order_id = 10"), employees)
    half.write.mode("append").parquet(f"{wh}/shop_orders.parquet")
    report = {r.table_name: (r.rows_already_loaded, r.rows_added) for r in J.resume_sales_load(spark, wh, o, li).collect()}
    assert report == {"shop_orders": (1, 1), "order_items": (0, 2)}
    again = {r.table_name: (r.rows_already_loaded, r.rows_added) for r in J.resume_sales_load(spark, wh, o, li).collect()}
    assert again == {"shop_orders": (2, 0), "order_items": (2, 0)}
    loaded = read_table(spark, wh, "shop_orders").where(F.col("order_id") >= 10)
    assert loaded.count() == 2 and loaded.select("employee_id").distinct().count() == 1
    changed, _ = batch(spark, [(10, datetime(2025, 10, 1, 9, 0), D("9.99"))], [])
    with pytest.raises(BatchRejected):
        J.resume_sales_load(spark, wh, changed, li)


def test_quarantine_of_staged_orders(spark):
    staged = spark.createDataFrame(
        [
            (1, datetime(2025, 1, 1), D("1.00")),  # id already loaded
            (7, datetime(2025, 1, 1), D("1.00")),
            (7, datetime(2025, 1, 1), D("1.00")),  # identical repeat: merged, copies 2
            (8, datetime(2025, 1, 1), D("1.00")),
            (8, datetime(2025, 1, 2), D("1.00")),  # same id, other values
            (9, None, D("1.00")),
        ],
        S.STAGED_ORDERS,
    )
    orders = spark.createDataFrame(ROWS["shop_orders"], S.SHOP_ORDERS)
    got = sorted((r.order_id, r.copies, r.reason) for r in L.quarantine_orders(staged, orders).collect())
    assert got == [(1, 1, "id_exists"), (7, 2, None), (8, 1, "conflicting_id"), (8, 1, "conflicting_id"), (9, 1, "null_field")]


def test_repeating_merges_and_loads_changes_nothing(spark, scratch):
    from steeped.operators import merges

    wh = write_root(spark, os.path.join(scratch, "wh"))
    orders, lines = batch(spark, GOOD_ORDERS, GOOD_LINES)
    first = J.load_sales_batch(spark, wh, menu(spark, GOOD_MENU), orders, lines).collect()
    assert all(r.batch_accepted for r in first)
    state = {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    again = J.load_sales_batch(spark, wh, menu(spark, GOOD_MENU), orders, lines).collect()
    assert all(not r.batch_accepted for r in again)
    assert state == {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    products = read_table(spark, wh, "products")
    upserted = merges.upsert(products, products, ["product_id"])
    assert sorted(map(tuple, upserted.collect())) == sorted(map(tuple, products.collect()))
    recipes = read_table(spark, wh, "product_recipe")
    assert merges.insert_missing(recipes, recipes, ["product_id", "ingredient_id"]).count() == recipes.count()


def test_resume_reapplies_the_menu_steps_once(spark, scratch):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    o, li = batch(spark, GOOD_ORDERS, GOOD_LINES)
    m = menu(spark, GOOD_MENU)
    first = {r.table_name: (r.rows_already_loaded, r.rows_added) for r in J.resume_sales_load(spark, wh, o, li, menu=m).collect()}
    assert first["products"] == (3, 2) and first["product_recipe"] == (3, 1)
    assert first["shop_orders"] == (0, 2) and first["order_items"] == (0, 2)
    again = {r.table_name: (r.rows_already_loaded, r.rows_added) for r in J.resume_sales_load(spark, wh, o, li, menu=m).collect()}
    assert again == {"products": (5, 0), "product_recipe": (4, 0), "shop_orders": (2, 0), "order_items": (2, 0)}
    assert read_table(spark, wh, "products").count() == 5


def test_resume_with_a_bad_menu_changes_nothing(spark, scratch):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    before = {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    o, li = batch(spark, GOOD_ORDERS, GOOD_LINES)
    bad_menu = menu(spark, GOOD_MENU + [(6, "x", "free", None, None)])
    with pytest.raises(BatchRejected):
        J.resume_sales_load(spark, wh, o, li, menu=bad_menu)
    after = {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    assert before == after


def test_resume_with_the_accepted_menu_rows_keeps_product_ids(spark, scratch):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    o, li = batch(spark, GOOD_ORDERS, GOOD_LINES)
    # The first line's price is deliberately broken for the test.
    broken = [(GOOD_MENU[0][0], GOOD_MENU[0][1], "free", *GOOD_MENU[0][3:]), *GOOD_MENU[1:]]
    accepted = M.accepted_rows(M.number_menu(menu(spark, broken)))
    before = {r.product_id: r.product_name for r in read_table(spark, wh, "products").collect()}
    J.resume_sales_load(spark, wh, o, li, menu=accepted, numbered=True)
    after = {r.product_id: r.product_name for r in read_table(spark, wh, "products").collect()}
    expected = {r.product_id: r.product_name for r in M.clean_menu(menu(spark, GOOD_MENU)).collect()}
    assert after == {**expected, 1: before[1]}


@pytest.mark.parametrize(
    "orders, lines, problem",
    [
        (GOOD_ORDERS, GOOD_LINES + [(22, 999, 1, 1, D("5.50"))], "line_unknown_order"),
        (GOOD_ORDERS + GOOD_ORDERS[:1], GOOD_LINES, "order_repeated_id"),
        (GOOD_ORDERS, GOOD_LINES + [(22, 10, 77, 1, D("5.50"))], "line_unknown_product"),
        (GOOD_ORDERS + [(1, datetime(2025, 10, 1, 9, 0), D("1.00"))], GOOD_LINES, "order_id_exists"),
    ],
)
def test_resume_of_an_invalid_batch_changes_nothing(spark, scratch, orders, lines, problem):
    wh = write_root(spark, os.path.join(scratch, "wh"))
    state = lambda: {n: sorted(map(tuple, read_table(spark, wh, n).collect()), key=repr) for n in S.MODEL_TABLES}
    before = state()
    with pytest.raises(BatchRejected) as error:
        J.resume_sales_load(spark, wh, *batch(spark, orders, lines), menu=menu(spark, GOOD_MENU))
    assert set(error.value.problems) == {problem}
    assert state() == before


def test_staged_tables_load_in_place_and_resume(spark, scratch):
    rows = {**ROWS, "menu_rows": GOOD_MENU, "staged_orders": GOOD_ORDERS, "staged_order_items": GOOD_LINES}
    root = write_root(spark, os.path.join(scratch, "shop"), rows)
    assert all(r.batch_accepted for r in J.load_staged_batch(spark, root).collect())
    assert count(spark, root, "order_items") == len(ROWS["order_items"]) + 2
    assert all(r.rows_added == 0 for r in J.resume_staged_batch(spark, root).collect())
