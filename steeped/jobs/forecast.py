"""Demand-planning jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steeped.plans import forecast as P
from steeped.sources.tables import read_table


def forecast_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    return P.forecast_daily_orders(read_table(spark, root, "shop_orders"))


def forecast_ingredient_demand(spark: SparkSession, root: str) -> DataFrame:
    return P.forecast_ingredient_demand(
        read_table(spark, root, "shop_orders"),
        read_table(spark, root, "order_items"),
        read_table(spark, root, "product_recipe"),
        read_table(spark, root, "inventory"),
    )


def ingredient_usage_with_modifications(spark: SparkSession, root: str) -> DataFrame:
    return P.ingredient_usage_with_modifications(
        read_table(spark, root, "order_items"),
        read_table(spark, root, "product_recipe"),
        read_table(spark, root, "modifications"),
        read_table(spark, root, "inventory"),
    )
