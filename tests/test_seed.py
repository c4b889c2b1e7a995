"""Seeding on the hand-sized shop: staging files round-trip exactly; a seeded shop is consistent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.jobs import load as J
from steeped.operators.merges import BatchRejected
from steeped.sources.csv import read_csv_text, read_stage_csv
from steeped.sources.tables import read_table
from tests.fixtures import ROWS, write_root

# An invented four-line menu whose fruit and tea match the fixture's inventory.
MENU = [(1, " plum milk tea", "$5.00", "PLUM", "milk"), (2, "fig tea\t", "4.00", "fig", None), (3, "lid", "1.00", "lid", ""), (4, "water", "$1.00", None, None)]


def shop(spark, root):
    rows = dict(ROWS)
    rows["menu_rows"] = MENU
    return write_root(spark, root, rows)


def test_stage_files_round_trip(spark, scratch):
    root = shop(spark, os.path.join(scratch, "shop"))
    out = os.path.join(scratch, "stage")
    report = {r.file_name: r.rows for r in J.seed_sales_stage(spark, root, out).collect()}
    products = read_stage_csv(spark, f"{out}/products_stage", "products")
    assert products.count() == report["products_stage"] == 4
    orders = read_stage_csv(spark, f"{out}/orders_stage", "staged_orders")
    items = read_stage_csv(spark, f"{out}/order_items_stage", "staged_order_items")
    assert orders.count() == report["orders_stage"] and items.count() == report["order_items_stage"]
    sums = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price_at_sale")).alias("s"))
    assert orders.join(sums, "order_id").where(F.col("s") != F.col("total_amount")).count() == 0
    assert items.join(products, "product_id", "left_anti").count() == 0
    recipe = read_csv_text(spark, f"{out}/product_recipe_stage", ["product_id", "ingredient_name", "quantity_per_unit"])
    assert sorted(tuple(r) for r in recipe.collect()) == [("1", "milk tea", "1.0"), ("1", "plum", "1.0"), ("2", "fig", "1.0"), ("3", "lid", "1.0")]


def test_stage_leaves_out_menu_rows_without_a_price(spark, scratch):
    # Two menu lines are deliberately broken for the test.
    rows = {**ROWS, "menu_rows": [MENU[0], (2, "free tea", "free", "fig", None), (3, "lid", "1.00", "lid", ""), (4, "x", None, None, None)]}
    root, out = write_root(spark, os.path.join(scratch, "shop"), rows), os.path.join(scratch, "stage")
    J.seed_sales_stage(spark, root, out).collect()
    products = read_stage_csv(spark, f"{out}/products_stage", "products")
    assert sorted(r.product_id for r in products.collect()) == [1, 3]
    items = read_stage_csv(spark, f"{out}/order_items_stage", "staged_order_items")
    assert {r.product_id for r in items.select("product_id").distinct().collect()} == {1, 3}
    rejects = spark.read.parquet(f"{out}/menu_quarantine").collect()
    assert sorted((r.product_id, r.reason) for r in rejects) == [(2, "bad_price"), (4, "bad_price")]


def test_seeded_shop_is_consistent(spark, scratch):
    root = shop(spark, os.path.join(scratch, "shop"))
    wh = os.path.join(scratch, "wh")
    counts = {r.table_name: r.row_count for r in J.seed_database(spark, root, wh).collect()}
    assert counts["employees"] == 4 and counts["products"] == 4 and counts["shop_orders"] > 0
    orders = read_table(spark, wh, "shop_orders")
    per_day = orders.groupBy(F.to_date("order_date")).agg(F.countDistinct("employee_id").alias("n"))
    assert per_day.where(F.col("n") != 1).count() == 0
    cashiers = [r.employee_id for r in read_table(spark, wh, "employees").where(F.col("role") == "Cashier").collect()]
    assert orders.where(~F.col("employee_id").isin(cashiers)).count() == 0
    lines = read_table(spark, wh, "order_items")
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert read_table(spark, wh, "product_recipe").count() == 5 + 1


def test_stage_files_load_into_the_shop(spark, scratch):
    root = shop(spark, os.path.join(scratch, "shop"))
    stage = os.path.join(root, "sales_stage")
    # Ids of a generated year start at 1, so the shop has no orders yet.
    for name in ("shop_orders", "order_items", "modifications"):
        spark.createDataFrame([], S.TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    files = {r.file_name: r.rows for r in J.seed_sales_stage(spark, root, stage).collect()}
    report = {r.table_name: r for r in J.load_stage_files(spark, root).collect()}
    for table, file in (("shop_orders", "orders_stage"), ("order_items", "order_items_stage")):
        row = report[table]
        assert row.rows_staged == row.rows_added == row.row_count == files[file]
    assert report["shop_orders"].value_total == report["order_items"].value_total > 0
    assert (report["products"].rows_added, report["products"].row_count) == (0, 4)
    before = {name: sorted(map(tuple, read_table(spark, root, name).collect())) for name in S.MODEL_TABLES}
    with pytest.raises(BatchRejected, match="order_id_exists"):
        J.load_stage_files(spark, root)
    assert before == {name: sorted(map(tuple, read_table(spark, root, name).collect())) for name in S.MODEL_TABLES}


def test_a_bad_value_fails_the_stage_load_whatever_is_read(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price_at_sale\n1,1,1,x,1.00\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_stage_csv(spark, path, "order_items_stage").count()
