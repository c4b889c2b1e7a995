"""Demand planning: order forecasts, ingredient restocking and modification-adjusted usage.

Forecasts are seasonal averages over recent history, computed with grouped
aggregates: a weekday profile of daily orders, and a weekly mean of recipe
usage per ingredient.  Both read only the last few weeks of history, so the
date filter prunes the scan when the tables are partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.functions.calendar import iso_dow
from steeped.functions.text import strip
from steeped.operators.spread import spread


def _daily_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def forecast_daily_orders(orders: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Orders forecast for each of the ``horizon`` days after the last order date.

    Each forecast is the mean number of orders on the same weekday over the
    last ``weeks`` weeks of history (days without orders count as zero).
    Returns forecast_day, iso_dow, forecast_orders.
    """
    spark = orders.sparkSession
    daily = _daily_orders(orders)
    last = daily.select(F.max("day")).scalar()
    recent = daily.where(F.col("day") > F.date_sub(last, 7 * weeks))
    profile = recent.groupBy(iso_dow("day").alias("iso_dow")).agg(
        (F.sum("orders") / F.lit(float(weeks))).alias("forecast_orders")
    )
    days = spark.range(1, horizon + 1).select(F.date_add(last, F.col("id").cast("int")).alias("forecast_day"))
    return (
        days.withColumn("iso_dow", iso_dow("forecast_day"))
        .join(F.broadcast(profile), "iso_dow", "left")
        .select("forecast_day", "iso_dow", F.coalesce("forecast_orders", F.lit(0.0)).alias("forecast_orders"))
        .orderBy("forecast_day")
    )


FORECAST_DAILY_ORDERS_SQL = """
WITH daily AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS orders FROM shop_orders
               WHERE order_date IS NOT NULL GROUP BY 1),
l AS (SELECT max(day) AS last FROM daily),
profile AS (SELECT isodow(day) AS dow, sum(orders) / 8.0 AS f FROM daily, l
            WHERE day > l.last - INTERVAL 56 DAY GROUP BY 1),
h AS (SELECT CAST(l.last + CAST(i AS INTEGER) AS DATE) AS forecast_day FROM l, range(1, 29) t(i))
SELECT h.forecast_day, CAST(isodow(h.forecast_day) AS INTEGER) AS iso_dow, coalesce(p.f, 0.0) AS forecast_orders
FROM h LEFT JOIN profile p ON p.dow = isodow(h.forecast_day) ORDER BY 1
"""


def weekly_ingredient_usage(orders: DataFrame, lines: DataFrame, recipe: DataFrame) -> DataFrame:
    """Recipe usage per ingredient per ISO week (Monday start) of sale."""
    dated = lines.select("order_id", "product_id", "quantity").join(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id"
    )
    units = dated.groupBy(F.date_trunc("week", "order_date").cast("date").alias("week"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    return (
        units.join(recipe.select("product_id", "ingredient_id", "quantity_per_unit"), "product_id")
        .groupBy("week", "ingredient_id")
        .agg(F.sum(F.col("units") * F.col("quantity_per_unit")).cast(S.AMOUNT_SUM).alias("used"))
    )


def forecast_ingredient_demand(
    orders: DataFrame,
    lines: DataFrame,
    recipe: DataFrame,
    inventory: DataFrame,
    weeks: int = 8,
    lead_weeks: float = 1.0,
) -> DataFrame:
    """Forecast weekly use of each ingredient and flag those to restock.

    The forecast is the mean usage over the last ``weeks`` complete weeks
    before the last order's week.  weeks_of_cover = stock / forecast; an
    ingredient needs restocking when it covers less than ``lead_weeks`` or its
    stock is not positive while it is used.
    """
    weekly = weekly_ingredient_usage(orders, lines, recipe)
    last_week = weekly.select(F.max("week")).scalar()
    window = weekly.where((F.col("week") < last_week) & (F.col("week") >= F.date_sub(last_week, 7 * weeks)))
    mean = window.groupBy("ingredient_id").agg(
        (F.sum("used").cast("double") / F.lit(float(weeks))).alias("forecast_weekly_use")
    )
    out = inventory.join(mean, "ingredient_id", "left").select(
        "ingredient_id",
        "ingredient_name",
        "on_hand_quantity",
        F.coalesce("forecast_weekly_use", F.lit(0.0)).alias("forecast_weekly_use"),
    )
    cover = F.when(
        F.col("forecast_weekly_use") > 0, F.col("on_hand_quantity").cast("double") / F.col("forecast_weekly_use")
    )
    return (
        out.withColumn("weeks_of_cover", cover)
        .withColumn(
            "restock",
            (F.col("forecast_weekly_use") > 0)
            & ((F.col("on_hand_quantity") <= 0) | (F.col("weeks_of_cover") < F.lit(lead_weeks))),
        )
        .orderBy("ingredient_id")
    )


# Modification types as intended, after trimming and upper-casing the stored value.
ADDING = ("ADD", "EXTRA", "LESS")
REMOVING = "REMOVE"


def ingredient_usage_with_modifications(
    lines: DataFrame, recipe: DataFrame, modifications: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Recipe usage per ingredient, adjusted by each line's modifications.

    Lines count once per order_item_id.  For a line of quantity q:
    ADD, EXTRA and LESS change the ingredient by q x quantity_change (LESS
    carries a negative change; a missing change counts 0); REMOVE takes away
    the recipe amount q x quantity_per_unit of that ingredient (nothing if it
    is not in the recipe).  Types are matched after trimming and
    upper-casing; other types and modifications of unknown lines are not
    applied but counted.  Returns ingredient_id, ingredient_name, recipe_use,
    added, removed, net_use, modifications_applied, modifications_ignored.
    """
    columns = lines.select("order_item_id", "product_id", "quantity")
    distinct = spread(columns, "order_item_id").dropDuplicates(["order_item_id"])
    units = distinct.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    base = (
        units.join(recipe.select("product_id", "ingredient_id", "quantity_per_unit"), "product_id")
        .groupBy("ingredient_id")
        .agg(F.sum(F.col("units") * F.col("quantity_per_unit")).cast(S.AMOUNT_SUM).alias("recipe_use"))
    )
    kind = F.upper(strip("modification_type"))
    mods = modifications.select("order_item_id", "ingredient_id", kind.alias("kind"), "quantity_change")
    on_lines = mods.join(distinct, "order_item_id", "left")
    with_recipe = on_lines.join(
        recipe.select("product_id", "ingredient_id", "quantity_per_unit"), ["product_id", "ingredient_id"], "left"
    )
    known_line = F.col("quantity").isNotNull()
    applied = known_line & (F.col("kind").isin(*ADDING) | (F.col("kind") == REMOVING))
    delta_add = F.when(
        known_line & F.col("kind").isin(*ADDING), F.col("quantity") * F.coalesce("quantity_change", F.lit(0))
    ).otherwise(F.lit(0))
    delta_remove = F.when(
        known_line & (F.col("kind") == REMOVING), F.col("quantity") * F.coalesce("quantity_per_unit", F.lit(0))
    ).otherwise(F.lit(0))
    adjust = with_recipe.groupBy("ingredient_id").agg(
        F.sum(delta_add).cast(S.AMOUNT_SUM).alias("added"),
        F.sum(delta_remove).cast(S.AMOUNT_SUM).alias("removed"),
        F.count_if(applied).alias("modifications_applied"),
        F.count_if(~applied).alias("modifications_ignored"),
    )
    zero = F.lit(0).cast(S.AMOUNT_SUM)
    return (
        base.join(adjust, "ingredient_id", "full_outer")
        .join(inventory.select("ingredient_id", "ingredient_name"), "ingredient_id", "left")
        .select(
            "ingredient_id",
            "ingredient_name",
            F.coalesce("recipe_use", zero).alias("recipe_use"),
            F.coalesce("added", zero).alias("added"),
            F.coalesce("removed", zero).alias("removed"),
            (F.coalesce("recipe_use", zero) + F.coalesce("added", zero) - F.coalesce("removed", zero))
            .cast(S.AMOUNT_SUM)
            .alias("net_use"),
            F.coalesce("modifications_applied", F.lit(0)).cast("bigint").alias("modifications_applied"),
            F.coalesce("modifications_ignored", F.lit(0)).cast("bigint").alias("modifications_ignored"),
        )
        .orderBy("ingredient_id")
    )
