"""CSV and Parquet sources on small invented files."""

from __future__ import annotations

import os
import pytest

from steeped.sources.csv import has_line_breaks_in_cells, read_csv_text, read_menu_csv, read_stage_csv, write_stage_csv
from steeped.sources.tables import SchemaMismatch, read_table
from tests.fixtures import frames, write_root


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_menu_csv_keeps_cells_and_order(spark, scratch):
    path = write(os.path.join(scratch, "menu.csv"), 'name,price,fruit,tea\r\n" mango\rtea ",$5.80,mango,milk \r\nplain,4.7,,\r\n"a, b",$1.00,kiwi,green')
    rows = sorted(tuple(r) for r in read_menu_csv(spark, path).collect())
    assert rows == [(1, " mango\rtea ", "$5.80", "mango", "milk "), (2, "plain", "4.7", None, None), (3, "a, b", "$1.00", "kiwi", "green")]


def test_menu_csv_pieces_give_the_same_rows(spark, scratch):
    folder = os.path.join(scratch, "pieces")
    os.makedirs(folder)
    write(os.path.join(folder, "part-0.csv"), "name,price\na,1\nb,2\n")
    write(os.path.join(folder, "part-1.csv"), "name,price\nc,3\n")
    rows = sorted(tuple(r) for r in read_menu_csv(spark, folder).collect())
    assert rows == [(1, "a", "1"), (2, "b", "2"), (3, "c", "3")]


@pytest.mark.parametrize(
    "cells, broken",
    [
        ('"a, b",$1.00', False),
        ('"say ""hi""","",x', False),
        ('"back\\\\",1', False),
        ('"two\nlines",1', True),
        ('5" cup,"two\nlines",5" cup', True),
        ('"escaped \\"\nquote",1', True),
        ('"return\ronly",1', True),
    ],
)
def test_line_breaks_in_cells_are_found(spark, scratch, cells, broken):
    path = write(os.path.join(scratch, "menu.csv"), f"name,price\n{cells}\nplain,2\n")
    assert has_line_breaks_in_cells(spark, path) == broken


def test_stage_csv_round_trip(spark, scratch):
    lines = frames(spark)["order_items"]
    write_stage_csv(lines, os.path.join(scratch, "lines"))
    back = read_stage_csv(spark, os.path.join(scratch, "lines"), "order_items")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_stage_csv_text_format(spark, scratch):
    orders = frames(spark)["shop_orders"].select("order_id", "order_date", "total_amount")
    write_stage_csv(orders, os.path.join(scratch, "orders"))
    text = read_csv_text(spark, os.path.join(scratch, "orders"), ["order_id", "order_date", "total_amount"])
    assert ("4", "2024-12-30 10:45:00", "10.50") in [tuple(r) for r in text.collect()]


def test_stage_csv_bad_value_fails(spark, scratch):
    path = write(os.path.join(scratch, "bad.csv"), "order_item_id,order_id,product_id,quantity,unit_price_at_sale\n1,1,1,x,1.00\n")
    with pytest.raises(Exception):
        read_stage_csv(spark, path, "order_items").collect()


def test_stage_csv_header_order_is_checked(spark, scratch):
    path = write(os.path.join(scratch, "swap.csv"), "order_id,order_item_id,product_id,quantity,unit_price_at_sale\n1,1,1,1,1.00\n")
    with pytest.raises(Exception):
        read_stage_csv(spark, path, "order_items").collect()


def test_stage_csv_empty_fields_are_null(spark, scratch):
    path = write(os.path.join(scratch, "nulls.csv"), "order_item_id,order_id,product_id,quantity,unit_price_at_sale\n1,1,1,,\n1,1,1,,\n")
    assert [tuple(r) for r in read_stage_csv(spark, path, "order_items").collect()] == [(1, 1, 1, None, None)] * 2


def test_read_table_checks_declared_schema(spark, scratch):
    root = write_root(spark, scratch)
    assert read_table(spark, root, "shop_orders").count() == 5
    frames(spark)["products"].withColumnRenamed("unit_price", "price").write.parquet(f"{root}/products.parquet", mode="overwrite")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "products")


@pytest.mark.parametrize("column", ["product_id", "product_name", "unit_price"])
def test_read_table_rejects_a_file_that_lacks_a_column(spark, scratch, column):
    root = write_root(spark, scratch)
    frames(spark)["products"].drop(column).write.parquet(f"{root}/products.parquet", mode="append")
    with pytest.raises(SchemaMismatch, match=column):
        read_table(spark, root, "products")


def test_read_table_keeps_nulls_and_extreme_values(spark, scratch):
    from decimal import Decimal

    from steeped import schema as S

    # The smallest price and id stand in for missing columns while files are checked; real rows may hold them too.
    rows = [(-9223372036854775807, None, Decimal("-99999999.99")), (None, None, None)]
    spark.createDataFrame(rows, S.PRODUCTS).write.parquet(f"{scratch}/products.parquet")
    assert sorted(map(tuple, read_table(spark, scratch, "products").collect()), key=str) == sorted(rows, key=str)


def test_stage_csv_keeps_strings_untrimmed(spark, scratch):
    from steeped import schema as S
    from decimal import Decimal

    # Invented product names with outer spaces, a comma, a quote and a tab.
    rows = [(1, "  spaced  ", Decimal("1.00")), (2, 'say "hi", ok', Decimal("2.50")), (3, "\ttab", Decimal("0.10"))]
    df = spark.createDataFrame(rows, S.PRODUCTS)
    write_stage_csv(df, os.path.join(scratch, "p"))
    back = sorted(tuple(r) for r in read_csv_text(spark, os.path.join(scratch, "p"), df.columns).collect())
    assert back == [("1", "  spaced  ", "1.00"), ("2", 'say "hi", ok', "2.50"), ("3", "\ttab", "0.10")]
