"""Every report against its SQL statement, run by DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from steeped.jobs import reports as J
from steeped.plans import reports as R
from tests.oracle import assert_same

# (job, SQL of the same result, whether row order is part of the result)
CASES = [
    (J.total_orders, R.TOTAL_ORDERS_SQL, False),
    (J.total_revenue, R.TOTAL_REVENUE_SQL, False),
    (J.total_products, R.TOTAL_PRODUCTS_SQL, False),
    (J.out_of_stock, R.OUT_OF_STOCK_SQL, True),
    (J.orders_by_week, R.ORDERS_BY_WEEK_SQL, True),
    (J.orders_by_month, R.ORDERS_BY_MONTH_SQL, True),
    (J.revenue_by_hour, R.REVENUE_BY_HOUR_SQL, True),
    (J.peak_sales_days, R.PEAK_SALES_DAYS_SQL, True),
    (J.avg_order_value_by_day, R.AVG_ORDER_VALUE_BY_DAY_SQL, True),
    (J.sales_by_weekday, R.SALES_BY_WEEKDAY_SQL, True),
    (J.weekday_hour_heatmap, R.WEEKDAY_HOUR_HEATMAP_SQL, True),
    (J.daily_revenue_running_total, R.DAILY_REVENUE_RUNNING_TOTAL_SQL, True),
    (J.rolling_7day_revenue, R.ROLLING_7DAY_REVENUE_SQL, True),
    (J.recipe_size, R.RECIPE_SIZE_SQL, True),
    (J.top_products_by_units, R.TOP_PRODUCTS_BY_UNITS_SQL, True),
    (J.top_products_by_revenue, R.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (J.top_ingredients, R.TOP_INGREDIENTS_SQL, True),
    (J.stock_after_sales, R.STOCK_AFTER_SALES_SQL, True),
    (J.ingredient_usage_by_month, R.INGREDIENT_USAGE_BY_MONTH_SQL, False),
    (J.modification_summary, R.MODIFICATION_SUMMARY_SQL, True),
    (J.cashier_performance, R.CASHIER_PERFORMANCE_SQL, True),
    (J.low_revenue_cashiers, R.LOW_REVENUE_CASHIERS_SQL, True),
    (J.cashier_revenue_by_month, R.CASHIER_REVENUE_BY_MONTH_SQL, True),
    (J.cashier_roster_check, R.CASHIER_ROSTER_CHECK_SQL, True),
    (J.price_deviation_lines, R.PRICE_DEVIATION_LINES_SQL, False),
    (J.unsold_products, R.UNSOLD_PRODUCTS_SQL, True),
    (J.products_without_recipe, R.PRODUCTS_WITHOUT_RECIPE_SQL, True),
    (J.duplicate_product_names, R.DUPLICATE_PRODUCT_NAMES_SQL, True),
    (J.first_last_sale_per_product, R.FIRST_LAST_SALE_PER_PRODUCT_SQL, False),
    (J.product_sales_by_month, R.PRODUCT_SALES_BY_MONTH_SQL, False),
    (J.reconcile_order_totals, R.RECONCILE_ORDER_TOTALS_SQL, False),
    (J.orders_without_lines, R.ORDERS_WITHOUT_LINES_SQL, False),
    (J.order_size_distribution, R.ORDER_SIZE_DISTRIBUTION_SQL, True),
    (J.late_staged_orders, R.LATE_STAGED_ORDERS_SQL, False),
    (J.top_product_pairs, R.TOP_PRODUCT_PAIRS_SQL, True),
    (J.order_details, R.ORDER_DETAILS_SQL, False),
    (J.basket_size_by_weekday, R.BASKET_SIZE_BY_WEEKDAY_SQL, True),
    (J.modification_rate_by_product, R.MODIFICATION_RATE_BY_PRODUCT_SQL, True),
    (J.cashier_hourly_throughput, R.CASHIER_HOURLY_THROUGHPUT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, job, sql, ordered):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql, ordered)
