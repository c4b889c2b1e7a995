"""Sales per date and product, kept as parts that add up: the history's and one for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.plans.load import QUARANTINE_STAGED_LINES_SQL, QUARANTINE_STAGED_ORDERS_SQL

#: Columns of the stored parts; ``part`` names the folder that a row lies in.
PARTS = "order_day date, product_id bigint, orders bigint, units bigint, revenue decimal(38,2), sold boolean, part string"


def lines_without_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored lines whose order is missing.  They count once a batch brings it."""
    return lines.join(orders.select("order_id"), "order_id", "left_anti").select(*lines.columns)


def sales_part(orders: DataFrame, lines: DataFrame, waiting: DataFrame | None = None) -> DataFrame:
    """What ``orders`` and their lines add to the summary, by ``order_day`` and ``product_id``.

    ``waiting`` are lines stored before their orders.  ``sold`` is false where
    only those count.  Lines are summed by order and product before they meet
    the orders, so an order counts once however many lines it has.
    """
    every = lines.withColumn("sold", F.lit(True))
    if waiting is not None:
        every = every.unionByName(waiting.withColumn("sold", F.lit(False)))
    amount = F.col("quantity") * F.col("unit_price_at_sale")
    sums = every.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(amount).cast(S.MONEY_SUM).alias("revenue"), F.max("sold").alias("sold")
    )
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("order_day"))
    return _summed(sums.join(dated, "order_id").withColumn("orders", F.lit(1)))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_day", "product_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(S.MONEY_SUM).alias("revenue"),
        F.max("sold").alias("sold"),
    )


def summary_of(parts: DataFrame, batch: str | None = None) -> DataFrame:
    """One row per date and product over all ``parts``; ``in_batch`` tells whether the part named ``batch`` sold it."""
    in_batch = F.col("sold") & F.col("part").eqNullSafe(F.lit(batch))
    summed = _summed(parts.withColumn("sold", in_batch))
    return summed.withColumnRenamed("sold", "in_batch").orderBy("order_day", "product_id")


SALES_SUMMARY_SQL = f"""
WITH bo AS (SELECT order_id, order_date FROM ({QUARANTINE_STAGED_ORDERS_SQL}) WHERE reason IS NULL),
bl AS (SELECT order_id, product_id, quantity, unit_price_at_sale FROM ({QUARANTINE_STAGED_LINES_SQL}) WHERE reason IS NULL),
o AS (SELECT order_id, order_date FROM shop_orders UNION ALL FROM bo),
l AS (SELECT order_id, product_id, quantity, unit_price_at_sale, false AS b FROM order_items UNION ALL SELECT *, true FROM bl)
SELECT order_date::DATE AS order_day, product_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price_at_sale)::DECIMAL(38,2) AS revenue, bool_or(b) AS in_batch
FROM l JOIN o USING (order_id) GROUP BY 1, 2 ORDER BY 1, 2
"""
