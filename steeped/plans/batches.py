"""What a staged sales batch would change: past revenue and the stock of ingredients.

Both take the rows that would load and leave the stored tables as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators.sequence import running_total
from steeped.operators.spread import spread, task_count
from steeped.plans.load import QUARANTINE_STAGED_LINES_SQL, QUARANTINE_STAGED_ORDERS_SQL


def late_batch_impact(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue of each date before and after the ``accepted`` late orders are loaded.

    Late orders are dated no later than the newest stored order.  Stored
    orders are reduced to one row a date before the two meet.
    """
    day = F.to_date("order_date").alias("order_day")
    total = lambda name: F.sum("total_amount").cast(S.MONEY_SUM).alias(name)
    newest = orders.select(F.max("order_date")).scalar()
    late = accepted.where(F.col("order_date") <= newest).groupBy(day)
    late = late.agg(F.count(F.lit(1)).alias("orders_added"), total("revenue_added"))
    stored = orders.where(F.col("order_date").isNotNull()).groupBy(day)
    stored = stored.agg(F.count(F.lit(1)).alias("orders_before"), total("revenue_before"))
    before = F.coalesce("revenue_before", F.lit(0)).cast(S.MONEY_SUM)
    return (
        late.join(stored, "order_day", "left")
        .select(
            "order_day",
            F.coalesce("orders_before", F.lit(0)).cast("bigint").alias("orders_before"),
            before.alias("revenue_before"),
            "orders_added",
            "revenue_added",
            F.when(before != 0, F.col("revenue_added").cast("double") / before.cast("double")).alias("revenue_change"),
        )
        .orderBy("order_day")
    )


_ACCEPTED_ORDERS_SQL = f"SELECT * FROM ({QUARANTINE_STAGED_ORDERS_SQL}) WHERE reason IS NULL"
_ACCEPTED_LINES_SQL = f"SELECT * FROM ({QUARANTINE_STAGED_LINES_SQL}) WHERE reason IS NULL"

LATE_BATCH_IMPACT_SQL = f"""
WITH late AS (SELECT order_date::DATE AS order_day, count(*) AS n, sum(total_amount) AS r FROM ({_ACCEPTED_ORDERS_SQL})
              WHERE order_date <= (SELECT max(order_date) FROM shop_orders) GROUP BY 1),
old AS (SELECT order_date::DATE AS order_day, count(*) AS n, sum(total_amount) AS r FROM shop_orders GROUP BY 1)
SELECT late.order_day, coalesce(old.n, 0) AS orders_before, coalesce(old.r, 0)::DECIMAL(38,2) AS revenue_before,
       late.n AS orders_added, late.r::DECIMAL(38,2) AS revenue_added,
       CASE WHEN coalesce(old.r, 0) <> 0 THEN late.r::DOUBLE / old.r::DOUBLE END AS revenue_change
FROM late LEFT JOIN old ON old.order_day = late.order_day ORDER BY 1
"""


def batch_stockouts(orders: DataFrame, lines: DataFrame, recipe: DataFrame, inventory: DataFrame) -> DataFrame:
    """When each ingredient ran out during a batch, and how many orders its stock could not cover.

    Stock falls by each order's recipe use, in order of date and id, and
    nothing is delivered.  Running totals are spread over slices of that order,
    so one ingredient in every drink does not end up in one task.  Ingredients
    that never run short have no row.
    """
    tasks = task_count(orders, lines)
    if tasks:
        orders, lines = (spread(rows, "order_id", tasks=tasks) for rows in (orders, lines))
    units = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    use = (F.col("units") * F.col("quantity_per_unit")).cast("decimal(28,1)")
    used = (
        units.join(recipe, "product_id")
        .groupBy("order_id", "ingredient_id")
        .agg(F.sum(use).cast(S.AMOUNT_SUM).alias("use"))
        .join(orders.select("order_id", "order_date"), "order_id")
    )
    falling = running_total(used, ["ingredient_id"], ["order_date", "order_id"], "use", "gone", True, out_type="decimal(38,1)")
    short = (F.col("use") > 0) & (F.col("gone") > F.col("on_hand_quantity"))
    first = F.min(F.when(short, F.struct("order_date", "order_id")))
    return (
        falling.join(inventory, "ingredient_id")
        .groupBy("ingredient_id", "ingredient_name", "on_hand_quantity")
        .agg(F.sum("use").cast(S.AMOUNT_SUM).alias("used"), first.alias("first"), F.count_if(short).alias("short_orders"))
        .where(F.col("short_orders") > 0)
        .select(
            "ingredient_id",
            "ingredient_name",
            "on_hand_quantity",
            "used",
            F.col("first.order_date").alias("ran_out_at"),
            F.col("first.order_id").alias("first_order_id"),
            "short_orders",
        )
        .orderBy("ingredient_id")
    )


BATCH_STOCKOUTS_SQL = f"""
WITH u AS (SELECT o.order_id, o.order_date, r.ingredient_id, sum(l.quantity * r.quantity_per_unit) AS use
           FROM ({_ACCEPTED_LINES_SQL}) l JOIN ({_ACCEPTED_ORDERS_SQL}) o ON o.order_id = l.order_id
           JOIN product_recipe r ON r.product_id = l.product_id GROUP BY ALL),
g AS (SELECT *, sum(use) OVER (PARTITION BY ingredient_id ORDER BY order_date, order_id) AS gone FROM u),
s AS (SELECT i.ingredient_id, i.ingredient_name, i.on_hand_quantity, g.*, g.use > 0 AND g.gone > i.on_hand_quantity AS short
      FROM g JOIN inventory i ON i.ingredient_id = g.ingredient_id)
SELECT ingredient_id, ingredient_name, on_hand_quantity, sum(use)::DECIMAL(38,1) AS used,
       min(order_date) FILTER (WHERE short) AS ran_out_at,
       arg_min(order_id, (order_date, order_id)) FILTER (WHERE short) AS first_order_id,
       count(*) FILTER (WHERE short) AS short_orders
FROM s GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE short) > 0 ORDER BY 1
"""
