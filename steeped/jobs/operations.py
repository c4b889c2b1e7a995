"""Jobs for the building-block operators: keyed picks, running targets, dense ids, roll-ups, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped.operators import rollups, sequence
from steeped.operators.merges import BatchRejected, cascade_delete, key_problems
from steeped.plans import load as L
from steeped.plans.reports import distinct_lines
from steeped.session import work_path
from steeped.sources.tables import append_table, read_table, write_table


def pick_one_per_group(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One order per calendar date, drawn uniformly and reproducibly from ``seed``."""
    orders = read_table(spark, root, "shop_orders").where(F.col("order_date").isNotNull())
    dated = orders.select(F.to_date("order_date").alias("order_day"), "order_id")
    return sequence.pick_one_per_group(dated, ["order_day"], "order_id", seed).orderBy("order_day")


PICK_ONE_PER_GROUP_SQL = """
SELECT order_day, order_id FROM (
  SELECT CAST(order_date AS DATE) AS order_day, order_id,
         row_number() OVER (PARTITION BY CAST(order_date AS DATE)
           ORDER BY ('0x' || substr(md5(concat_ws('|', '42', 'pick', CAST(CAST(order_date AS DATE) AS VARCHAR),
                                                  CAST(order_id AS VARCHAR))), 1, 15))::BIGINT, order_id) AS rn
  FROM shop_orders WHERE order_date IS NOT NULL)
WHERE rn = 1 ORDER BY 1
"""


def take_until_target(spark: SparkSession, root: str, target: str = "5000.00") -> DataFrame:
    """Per date, orders in time order while the revenue before them is below ``target``."""
    orders = read_table(spark, root, "shop_orders").where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    dated = orders.select("order_id", "order_date", "total_amount", F.to_date("order_date").alias("order_day"))
    kept = sequence.take_until_target(dated, ["order_day"], ["order_date", "order_id"], "total_amount", target)
    return kept.select("order_id", "order_day", "running_before")


TAKE_UNTIL_TARGET_SQL = """
SELECT order_id, order_day, running_before FROM (
  SELECT order_id, CAST(order_date AS DATE) AS order_day,
         CAST(coalesce(sum(total_amount) OVER (PARTITION BY CAST(order_date AS DATE) ORDER BY order_date, order_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(38,2)) AS running_before
  FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL)
WHERE running_before < 5000.00 ORDER BY 1
"""


def assign_dense_ids(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Gap-free ids from ``offset + 1`` for orders by time, then id (undated orders last)."""
    orders = read_table(spark, root, "shop_orders").select("order_id", "order_date")
    numbered = sequence.assign_dense_ids(orders, ["order_date", "order_id"], offset=offset)
    return numbered.select("order_id", "dense_id")


ASSIGN_DENSE_IDS_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS BIGINT) AS dense_id
FROM shop_orders ORDER BY 2
"""


def assign_daily_cashier(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each staged order with the one cashier drawn for its date."""
    return L.assign_daily_cashier(
        read_table(spark, root, "staged_orders"), read_table(spark, root, "employees"), seed
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return rollups.order_totals(read_table(spark, root, "order_items"))


def key_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    return rollups.key_high_water_marks(
        read_table(spark, root, "products"),
        read_table(spark, root, "shop_orders"),
        read_table(spark, root, "order_items"),
    )


def dedupe_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write order lines with each stored copy collapsed to one row, to table root ``out``."""
    out = out or work_path(spark, "dedupe")
    write_table(distinct_lines(read_table(spark, root, "order_items")), out, "order_items")
    return read_table(spark, out, "order_items")


DEDUPE_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items ORDER BY order_item_id"


def append_staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Append ``staged_order_items`` to ``order_items`` under ``root`` if the batch keys are valid.

    The batch is rejected, and the table left as stored, when a key is NULL,
    repeats within the batch (identical repeats included) or already exists.
    Returns the stored lines after the job.
    """
    target = read_table(spark, root, "order_items")
    batch = read_table(spark, root, "staged_order_items")
    problems = key_problems(batch, ["order_item_id"], target)
    if not problems:
        append_table(batch, root, "order_items")
    return read_table(spark, root, "order_items")


def append_rows(spark: SparkSession, root: str, batch: DataFrame, table: str, keys) -> None:
    """Append ``batch`` to ``table`` under ``root``; raise ``BatchRejected`` before writing on a bad key."""
    problems = key_problems(batch, keys, read_table(spark, root, table))
    if problems:
        raise BatchRejected(problems)
    append_table(batch, root, table)


def cascade_delete_orders(
    spark: SparkSession, root: str, day: str = "2024-12-25", out: str | None = None
) -> DataFrame:
    """Delete the orders of ``day`` with their lines and those lines' modifications.

    The three rewritten tables are written together to a new table root
    ``out``; returns rows removed and left per table.
    """
    out = out or work_path(spark, "cascade")
    tables = {n: read_table(spark, root, n) for n in ("shop_orders", "order_items", "modifications")}
    doomed = tables["shop_orders"].where(F.to_date("order_date") == F.lit(day).cast("date")).select("order_id")
    kept = cascade_delete(tables["shop_orders"], tables["order_items"], tables["modifications"], doomed)
    for name, df in kept.items():
        write_table(df, out, name)
    return _counts_report(spark, root, out)


def _counts_report(spark: SparkSession, before_root: str, after_root: str) -> DataFrame:
    """Rows removed and left per table, from one scan of each table's two versions."""
    rows = None
    for name in ("shop_orders", "order_items", "modifications"):
        before = read_table(spark, before_root, name).select(F.lit(1).alias("_b"), F.lit(None).cast("int").alias("_a"))
        after = read_table(spark, after_root, name).select(F.lit(None).cast("int").alias("_b"), F.lit(1).alias("_a"))
        counted = before.unionByName(after).agg(
            F.count("_b").alias("_before"), F.count("_a").alias("rows_left")
        ).select(
            F.lit(name).alias("table_name"),
            (F.col("_before") - F.col("rows_left")).alias("rows_removed"),
            "rows_left",
        )
        rows = counted if rows is None else rows.unionByName(counted)
    return rows


CASCADE_DELETE_ORDERS_SQL = """
WITH d AS (SELECT order_id FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2024-12-25'),
dl AS (SELECT DISTINCT order_item_id FROM order_items WHERE order_id IN (SELECT order_id FROM d))
SELECT 'shop_orders' AS table_name,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) AS rows_removed,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM d)) AS rows_left FROM shop_orders
UNION ALL
SELECT 'order_items', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d)) FROM order_items
UNION ALL
SELECT 'modifications', count(*) FILTER (WHERE order_item_id IN (SELECT order_item_id FROM dl)),
       count(*) FILTER (WHERE order_item_id IS NULL OR order_item_id NOT IN (SELECT order_item_id FROM dl))
FROM modifications
"""
