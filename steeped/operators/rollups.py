"""Roll-ups used when numbering and loading batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators.spread import spread


def lines_by_order(lines: DataFrame, *columns) -> DataFrame:
    """Line columns hash-partitioned on order_id, once, in tasks of a bounded number of lines.

    Collapsing copies (per order and line id), summing per order and joining
    orders all cluster on order_id, so they reuse this one shuffle.
    """
    return spread(lines.select("order_id", *columns), "order_id")


def line_totals_per_order(lines: DataFrame) -> DataFrame:
    """Exact sum of quantity x sale price per order, each line id counted once.

    Lines are spread by order and line id, so that an order of very many lines
    is summed by many tasks.
    """
    amount = F.col("quantity") * F.col("unit_price_at_sale")
    per_line = lines.groupBy("order_id", "order_item_id").agg(F.first(amount).alias("_amount"))
    return per_line.groupBy("order_id").agg(F.sum("_amount").alias("line_total"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Order total per order id: exact sum of quantity times sale price over distinct lines."""
    return line_totals_per_order(lines).select("order_id", F.col("line_total").cast(S.MONEY).alias("total_amount"))


ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(quantity * unit_price_at_sale) AS DECIMAL(10,2)) AS total_amount
FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1 ORDER BY 1
"""


def key_high_water_marks(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Highest product, order and line id (0 for an empty table), for numbering the next batch."""
    parts = [
        ("products", products, "product_id"),
        ("shop_orders", orders, "order_id"),
        ("order_items", lines, "order_item_id"),
    ]
    out = None
    for name, df, key in parts:
        row = df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_id")).select(
            F.lit(name).alias("table_name"), "max_id"
        )
        out = row if out is None else out.unionByName(row)
    return out


KEY_HIGH_WATER_MARKS_SQL = """
SELECT 'products' AS table_name, CAST(coalesce(max(product_id), 0) AS BIGINT) AS max_id FROM products
UNION ALL SELECT 'shop_orders', coalesce(max(order_id), 0) FROM shop_orders
UNION ALL SELECT 'order_items', coalesce(max(order_item_id), 0) FROM order_items
"""
