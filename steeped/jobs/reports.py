"""Report jobs: each reads the tables it needs from ``root`` and returns the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steeped import session
from steeped.jobs import load as load_jobs
from steeped.plans import batches, crawl, purchasing, staffing
from steeped.plans import reports as R
from steeped.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def total_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.total_orders(_t(spark, root, "shop_orders"))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.total_revenue(_t(spark, root, "shop_orders"))


def total_products(spark: SparkSession, root: str) -> DataFrame:
    return R.total_products(_t(spark, root, "products"))


def out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    return R.out_of_stock(_t(spark, root, "inventory"))


def orders_by_week(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_by_week(_t(spark, root, "shop_orders"))


def orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_by_month(_t(spark, root, "shop_orders"))


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_hour(_t(spark, root, "shop_orders"))


def peak_sales_days(spark: SparkSession, root: str) -> DataFrame:
    return R.peak_sales_days(_t(spark, root, "shop_orders"))


def avg_order_value_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_order_value_by_day(_t(spark, root, "shop_orders"))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_weekday(_t(spark, root, "shop_orders"))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return R.weekday_hour_heatmap(_t(spark, root, "shop_orders"))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_revenue_running_total(_t(spark, root, "shop_orders"))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.rolling_7day_revenue(_t(spark, root, "shop_orders"))


def recipe_size(spark: SparkSession, root: str) -> DataFrame:
    return R.recipe_size(_t(spark, root, "product_recipe"))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_by_units(_t(spark, root, "order_items"), _t(spark, root, "products"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_by_revenue(_t(spark, root, "order_items"), _t(spark, root, "products"))


def top_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return R.top_ingredients(
        _t(spark, root, "order_items"), _t(spark, root, "product_recipe"), _t(spark, root, "inventory")
    )


def stock_after_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.stock_after_sales(
        _t(spark, root, "inventory"), _t(spark, root, "product_recipe"), _t(spark, root, "order_items")
    )


def ingredient_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.ingredient_usage_by_month(
        _t(spark, root, "shop_orders"), _t(spark, root, "order_items"), _t(spark, root, "product_recipe")
    )


def modification_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.modification_summary(_t(spark, root, "modifications"))


def cashier_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.cashier_performance(_t(spark, root, "shop_orders"), _t(spark, root, "employees"))


def low_revenue_cashiers(spark: SparkSession, root: str) -> DataFrame:
    return R.low_revenue_cashiers(_t(spark, root, "shop_orders"), _t(spark, root, "employees"))


def cashier_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.cashier_revenue_by_month(_t(spark, root, "shop_orders"), _t(spark, root, "employees"))


def cashier_roster_check(spark: SparkSession, root: str) -> DataFrame:
    return R.cashier_roster_check(_t(spark, root, "shop_orders"))


def price_deviation_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.price_deviation_lines(_t(spark, root, "order_items"), _t(spark, root, "products"))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    return R.unsold_products(_t(spark, root, "products"), _t(spark, root, "order_items"))


def products_without_recipe(spark: SparkSession, root: str) -> DataFrame:
    return R.products_without_recipe(_t(spark, root, "products"), _t(spark, root, "product_recipe"))


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_product_names(_t(spark, root, "products"))


def first_last_sale_per_product(spark: SparkSession, root: str) -> DataFrame:
    return R.first_last_sale_per_product(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def product_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.product_sales_by_month(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def approx_distinct_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_products_by_month(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def approx_median_order_value_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_median_order_value_by_day(_t(spark, root, "shop_orders"))


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.reconcile_order_totals(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_without_lines(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.order_size_distribution(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def late_staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.late_staged_orders(_t(spark, root, "staged_orders"), _t(spark, root, "shop_orders"))


def top_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return R.top_product_pairs(_t(spark, root, "order_items"))


def order_details(spark: SparkSession, root: str) -> DataFrame:
    return R.order_details(
        _t(spark, root, "shop_orders"),
        _t(spark, root, "employees"),
        _t(spark, root, "order_items"),
        _t(spark, root, "products"),
        _t(spark, root, "modifications"),
    )


def basket_size_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.basket_size_by_weekday(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def modification_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return R.modification_rate_by_product(_t(spark, root, "order_items"), _t(spark, root, "modifications"))


def cashier_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    return R.cashier_hourly_throughput(_t(spark, root, "shop_orders"), _t(spark, root, "employees"))


# ---------------------------------------------------------------------------
# Staffing, purchasing and other shops' menus
# ---------------------------------------------------------------------------


def off_shift_orders(spark: SparkSession, root: str) -> DataFrame:
    return staffing.off_shift_orders(_t(spark, root, "shop_orders"), _t(spark, root, "shifts"))


def staffing_gap_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return staffing.staffing_gap_by_hour(*(_t(spark, root, name) for name in ("shop_orders", "shifts", "employees")))


def product_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    names = ("shop_orders", "order_items", "product_recipe", "ingredient_supply")
    return purchasing.product_margin_by_month(*(_t(spark, root, name) for name in names))


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    names = ("inventory", "ingredient_supply", "shop_orders", "order_items", "product_recipe")
    return purchasing.restock_plan(*(_t(spark, root, name) for name in names))


def archive_recrawl_delta(spark: SparkSession, root: str) -> DataFrame:
    return crawl.recrawl_delta(_t(spark, root, "archived_pages"), _t(spark, root, "recrawled_pages"))


def late_batch_impact(spark: SparkSession, root: str) -> DataFrame:
    return batches.late_batch_impact(load_jobs.loadable_batch(spark, root)[0], _t(spark, root, "shop_orders"))


def batch_stockouts(spark: SparkSession, root: str) -> DataFrame:
    recipe, inventory = _t(spark, root, "product_recipe"), _t(spark, root, "inventory")
    orders, lines = (session.materialize(rows, "loadable") for rows in load_jobs.loadable_batch(spark, root))
    return batches.batch_stockouts(orders, lines, recipe, inventory)
