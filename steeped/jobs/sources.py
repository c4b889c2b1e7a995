"""Source and sink jobs: scanning stored tables and writing staging CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steeped.session import work_path
from steeped.sources.csv import read_csv_text, write_stage_csv
from steeped.sources.tables import read_table


def read_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order row, with the declared columns and types."""
    return read_table(spark, root, "shop_orders")


def write_orders_stage_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the orders as a staging CSV under ``out`` and return the files read back as text."""
    out = out or work_path(spark, "orders-stage-csv")
    orders = read_table(spark, root, "shop_orders").select("order_id", "order_date", "total_amount")
    write_stage_csv(orders, out)
    return read_csv_text(spark, out, ["order_id", "order_date", "total_amount"])


READ_SHOP_ORDERS_SQL = "SELECT order_id, order_date, total_amount, employee_id FROM shop_orders"

WRITE_ORDERS_STAGE_CSV_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
       CAST(total_amount AS VARCHAR) AS total_amount
FROM shop_orders
"""
