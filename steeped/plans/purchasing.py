"""Ingredient costs: product margins and the next purchase of each ingredient.

Quotients are rounded from exact whole numbers (tenths of an ingredient's
unit), never from a value that was rounded before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.plans.reports import ingredient_usage, product_sales_by_month

COST_SUM = "decimal(38,3)"


def recipe_costs(recipe: DataFrame, supply: DataFrame) -> DataFrame:
    """``product_id`` and ``unit_cost``, null if any ingredient's cost is unknown; products without a recipe have no row."""
    priced = recipe.join(supply.select("ingredient_id", "unit_cost"), "ingredient_id", "left")
    cost = F.col("quantity_per_unit") * F.col("unit_cost")
    known = F.count(cost) == F.count(F.lit(1))
    return priced.groupBy("product_id").agg(F.when(known, F.sum(cost)).alias("unit_cost"))


def product_margin_by_month(orders: DataFrame, lines: DataFrame, recipe: DataFrame, supply: DataFrame) -> DataFrame:
    """Units, revenue, ingredient cost and margin per product and calendar month.

    Lines are summed first, and each product's recipe is costed once.  Cost and
    margin are null where the recipe or one of its costs is missing.
    """
    sales = product_sales_by_month(orders, lines)
    cost = (F.col("units").cast("decimal(19,0)") * F.col("unit_cost").cast("decimal(18,3)")).cast(COST_SUM)
    return (
        sales.join(recipe_costs(recipe, supply), "product_id", "left")
        .withColumn("ingredient_cost", cost)
        .withColumn("margin", (F.col("revenue") - F.col("ingredient_cost")).cast(COST_SUM))
        .select("year", "month", "product_id", "units", "revenue", "ingredient_cost", "margin")
    )


PRODUCT_MARGIN_BY_MONTH_SQL = """
WITH c AS (SELECT r.product_id, CASE WHEN count(*) = count(r.quantity_per_unit * s.unit_cost)
                                     THEN sum(r.quantity_per_unit * s.unit_cost) END AS cost
           FROM product_recipe r LEFT JOIN ingredient_supply s ON s.ingredient_id = r.ingredient_id GROUP BY 1),
m AS (SELECT year(o.order_date)::INTEGER AS year, month(o.order_date)::INTEGER AS month, i.product_id,
             sum(i.quantity)::BIGINT AS units, sum(i.quantity * i.unit_price_at_sale)::DECIMAL(38,2) AS revenue,
             sum(i.quantity * c.cost)::DECIMAL(38,3) AS ingredient_cost
      FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN c ON c.product_id = i.product_id
      WHERE o.order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, (revenue - ingredient_cost)::DECIMAL(38,3) AS margin FROM m
"""


def _tenths(amount: str) -> Column:
    return (F.col(amount) * 10).cast("decimal(38,0)")


def restock_plan(
    inventory: DataFrame,
    supply: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    recipe: DataFrame,
    cover_days: int = 7,
    window_days: int = 56,
) -> DataFrame:
    """How long each ingredient lasts at its recent use, how much to order and what that costs.

    Recent use is that of the ``window_days`` dates up to the newest order's.
    The order covers the delivery time and ``cover_days`` more.  Quantity and
    cost are null where the delivery time is unknown, the cost also where the
    price is.
    """
    newest = orders.select(F.to_date(F.max("order_date"))).scalar()
    since = F.date_sub(newest, window_days - 1).cast("timestamp_ntz")
    recent = orders.where(F.col("order_date") >= since).select("order_id")
    used = ingredient_usage(lines.join(recent, "order_id", "left_semi"), recipe)
    # The stock that the time until the purchase after next needs, less what is there, in tenths of a unit times window_days.
    short = _tenths("used") * (F.col("lead_time_days") + cover_days) - _tenths("on_hand_quantity") * window_days
    lasts = (
        F.when(F.col("on_hand_quantity") <= 0, F.lit(0))
        .when(F.col("used") > 0, F.expr(f"(stock * {window_days}) div use"))
        .cast("bigint")
    )
    whole = F.when(F.col("short") > 0, F.expr(f"(short + {10 * window_days - 1}) div {10 * window_days}"))
    return (
        inventory.join(used, "ingredient_id", "left")
        .join(supply, "ingredient_id", "left")
        .withColumn("used", F.coalesce("used", F.lit(0)).cast(S.AMOUNT_SUM))
        .withColumn("stock", _tenths("on_hand_quantity").cast("decimal(20,0)"))
        .withColumn("use", _tenths("used").cast("decimal(20,0)"))
        .withColumn("short", short.cast("decimal(38,0)"))
        .withColumn("order_quantity", F.when(F.col("short").isNotNull(), F.coalesce(whole, F.lit(0))).cast("bigint"))
        .select(
            "ingredient_id",
            "ingredient_name",
            "on_hand_quantity",
            "used",
            lasts.alias("days_left"),
            "order_quantity",
            (F.col("order_quantity") * F.col("unit_cost")).cast(S.MONEY_SUM).alias("order_cost"),
        )
        .orderBy("ingredient_id")
    )


RESTOCK_PLAN_SQL = """
WITH n AS (SELECT max(order_date)::DATE AS newest FROM shop_orders),
u AS (SELECT r.ingredient_id, sum(i.quantity * r.quantity_per_unit) AS used
      FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN product_recipe r ON r.product_id = i.product_id, n
      WHERE o.order_date::DATE > n.newest - 56 GROUP BY 1),
b AS (SELECT i.*, coalesce(u.used, 0)::DECIMAL(38,1) AS used, s.lead_time_days, s.unit_cost,
             (i.on_hand_quantity * 10)::HUGEINT AS stock, (coalesce(u.used, 0) * 10)::HUGEINT AS u10
      FROM inventory i LEFT JOIN u ON u.ingredient_id = i.ingredient_id
      LEFT JOIN ingredient_supply s ON s.ingredient_id = i.ingredient_id),
q AS (SELECT *, CASE WHEN lead_time_days IS NOT NULL THEN
               greatest(0, (greatest(0, u10 * (lead_time_days + 7) - stock * 56) + 559) // 560)::BIGINT END AS order_quantity FROM b)
SELECT ingredient_id, ingredient_name, on_hand_quantity, used,
       CASE WHEN stock <= 0 THEN 0 WHEN u10 > 0 THEN (stock * 56) // u10 END::BIGINT AS days_left,
       order_quantity, (order_quantity * unit_cost)::DECIMAL(38,2) AS order_cost
FROM q ORDER BY 1
"""
