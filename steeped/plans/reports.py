"""Sales, product, ingredient and staff reports over the shop's tables.

Each report is a function from DataFrames to a DataFrame, written with Spark's
own operators so that Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial (map-side) aggregation.  Fact rows are always
aggregated before they meet a dimension, so a hot product or cashier is
absorbed by the partial aggregate instead of landing in one join task.

Money sums are exact decimals, reported as ``decimal(38,2)``; ingredient
amounts as ``decimal(38,1)``.  Top-k reports break ties by the smaller key and
keep ``limit`` next to ``orderBy`` so Spark plans a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.

Every report has an SQL statement of the same result (``*_SQL``), written for
any engine that registers the tables as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.functions import calendar as C
from steeped.functions.text import WHITESPACE_CLASS, strip_lower
from steeped.operators.rollups import line_totals_per_order, lines_by_order
from steeped.operators.sequence import running_total
from steeped.operators.spread import spread, task_count

# ---------------------------------------------------------------------------
# Headline counts
# ---------------------------------------------------------------------------


def total_orders(orders: DataFrame) -> DataFrame:
    """Number of order rows; every row counts."""
    return orders.agg(F.count(F.lit(1)).alias("order_count"))


TOTAL_ORDERS_SQL = "SELECT count(*) AS order_count FROM shop_orders"


def total_revenue(orders: DataFrame) -> DataFrame:
    """Exact sum of stored order totals; NULL on an empty table."""
    return orders.agg(F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"))


TOTAL_REVENUE_SQL = "SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM shop_orders"


def total_products(products: DataFrame) -> DataFrame:
    """Number of product rows; repeated names count separately."""
    return products.agg(F.count(F.lit(1)).alias("product_count"))


TOTAL_PRODUCTS_SQL = "SELECT count(*) AS product_count FROM products"


def out_of_stock(inventory: DataFrame) -> DataFrame:
    """Ingredients whose stock is exactly zero; negative stock is not listed."""
    return inventory.where(F.col("on_hand_quantity") == F.lit(0)).orderBy("ingredient_id")


OUT_OF_STOCK_SQL = """
SELECT ingredient_id, ingredient_name, on_hand_quantity
FROM inventory WHERE on_hand_quantity = 0 ORDER BY ingredient_id
"""

# ---------------------------------------------------------------------------
# Orders over the calendar
# ---------------------------------------------------------------------------


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def orders_by_week(orders: DataFrame, with_key: bool = True) -> DataFrame:
    """Orders per ISO week number, years pooled.

    ``with_key=False`` drops the ``week`` column, leaving the bare measures in the
    same order.
    """
    out = (
        _dated(orders)
        .groupBy(C.iso_week("order_date").alias("week"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("week")
    )
    return out if with_key else out.drop("week")


ORDERS_BY_WEEK_SQL = """
SELECT CAST(weekofyear(order_date) AS INTEGER) AS week, count(*) AS orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def orders_by_month(orders: DataFrame, with_key: bool = True) -> DataFrame:
    """Orders per month number 1-12, years pooled.

    ``with_key=False`` drops the ``month`` column, leaving the bare measures in the
    same order.
    """
    out = (
        _dated(orders)
        .groupBy(C.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("month")
    )
    return out if with_key else out.drop("month")


ORDERS_BY_MONTH_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month, count(*) AS orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_by_hour(orders: DataFrame, with_key: bool = True) -> DataFrame:
    """Revenue per hour of the day, all dates pooled.

    ``with_key=False`` drops the ``hour`` column, leaving the bare measures in the
    same order.
    """
    out = (
        _dated(orders)
        .groupBy(C.hour("order_date").alias("hour"))
        .agg(F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"))
        .orderBy("hour")
    )
    return out if with_key else out.drop("hour")


REVENUE_BY_HOUR_SQL = """
SELECT CAST(hour(order_date) AS INTEGER) AS hour, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def peak_sales_days(orders: DataFrame, k: int = 10, with_key: bool = True) -> DataFrame:
    """The k days of the month (1-31) with the most revenue, pooling all months.

    ``with_key=False`` drops the ``day_of_month`` column, leaving the bare measures in the
    same order.
    """
    out = (
        _dated(orders)
        .groupBy(C.day_of_month("order_date").alias("day_of_month"))
        .agg(F.sum("total_amount").cast(S.MONEY_SUM).alias("total"))
        .orderBy(F.desc_nulls_last("total"), F.asc("day_of_month"))
        .limit(k)
    )
    return out if with_key else out.drop("day_of_month")


PEAK_SALES_DAYS_SQL = """
SELECT CAST(day(order_date) AS INTEGER) AS day_of_month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
ORDER BY total DESC NULLS LAST, day_of_month LIMIT 10
"""


def _daily(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per calendar date."""
    return (
        _dated(orders)
        .groupBy(C.order_day("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("total_amount").alias("priced_orders"),
            F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"),
        )
    )


def avg_order_value_by_day(orders: DataFrame) -> DataFrame:
    """Mean order total per date: exact sum over the count of priced orders."""
    return (
        _daily(orders)
        .select(
            "order_day",
            F.try_divide(F.col("revenue").cast("double"), F.col("priced_orders").cast("double")).alias(
                "avg_order_value"
            ),
        )
        .orderBy("order_day")
    )


AVG_ORDER_VALUE_BY_DAY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day,
       CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(total_amount), 0) AS avg_order_value
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def sales_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders and revenue per weekday, Monday first."""
    return (
        _dated(orders)
        .groupBy(C.iso_dow("order_date").alias("iso_dow"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"),
        )
        .select(
            "iso_dow",
            # Weekday names in ISO order, Monday first.
            F.element_at(
                F.array(*[F.lit(d) for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")]), F.col("iso_dow")
            ).alias("weekday"),
            "orders_count",
            "revenue",
        )
        .orderBy("iso_dow")
    )


SALES_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS iso_dow, strftime(min(order_date), '%a') AS weekday,
       count(*) AS orders_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def weekday_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders and revenue per ISO weekday and hour of day."""
    return (
        _dated(orders)
        .groupBy(C.iso_dow("order_date").alias("iso_dow"), C.hour("order_date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"),
        )
        .orderBy("iso_dow", "hour")
    )


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS iso_dow, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_revenue_running_total(orders: DataFrame) -> DataFrame:
    """Orders and revenue per date, with revenue accumulated from the first date.

    The running sum uses the sliced running total of
    ``steeped.operators.sequence``: dates are range-partitioned, summed within
    each slice and offset by the totals of earlier slices, so no single task
    orders all dates.
    """
    days = _daily(orders).select("order_day", "orders", "revenue")
    running = running_total(days, [], ["order_day"], "revenue", "running_revenue", include_current=True)
    return running.select("order_day", "orders", "revenue", "running_revenue").orderBy("order_day")


DAILY_REVENUE_RUNNING_TOTAL_SQL = """
SELECT order_day, orders, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
             CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
      FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1) d
ORDER BY order_day
"""


def rolling_7day_revenue(orders: DataFrame, days: int = 7) -> DataFrame:
    """Revenue over the ``days`` calendar days ending at each trading date.

    Each date's revenue is sent to the dates it counts towards (itself and the
    next ``days - 1``), summed per target date, and kept only for trading
    dates: a shuffle on the date, with no ordered window over all dates.
    """
    daily = _daily(orders).select("order_day", "revenue")
    spread = daily.select(
        F.explode(F.sequence(F.col("order_day"), F.date_add("order_day", days - 1))).alias("order_day"),
        "revenue",
    )
    windowed = spread.groupBy("order_day").agg(F.sum("revenue").cast(S.MONEY_SUM).alias("revenue_7d"))
    return windowed.join(daily.select("order_day"), "order_day", "left_semi").orderBy("order_day")


ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS order_day, sum(total_amount) AS revenue
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.order_day, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM d a JOIN d b ON b.order_day BETWEEN a.order_day - INTERVAL 6 DAY AND a.order_day
GROUP BY a.order_day ORDER BY a.order_day
"""

# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------


def recipe_size(recipe: DataFrame, with_key: bool = True) -> DataFrame:
    """Recipe rows per product; products without a recipe are absent.

    ``with_key=False`` drops the ``product_id`` column, leaving the bare measures in the
    same order.
    """
    out = (
        recipe.groupBy("product_id").agg(F.count(F.lit(1)).alias("ingredient_count")).orderBy("product_id")
    )
    return out if with_key else out.drop("product_id")


RECIPE_SIZE_SQL = """
SELECT product_id, count(*) AS ingredient_count FROM product_recipe GROUP BY 1 ORDER BY 1
"""


def top_products_by_units(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units sold (lines as stored), ties to the smaller id."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_units_sold"))
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "total_units_sold")
        .orderBy(F.desc_nulls_last("total_units_sold"), F.asc("product_id"))
        .limit(k)
    )


TOP_PRODUCTS_BY_UNITS_SQL = """
WITH sold AS (SELECT product_id, sum(quantity) AS measure FROM order_items GROUP BY ALL)
SELECT product_id, product_name, measure::BIGINT AS total_units_sold
FROM products JOIN sold USING (product_id)
ORDER BY measure DESC NULLS LAST, product_id
LIMIT 10
"""


def _line_revenue():
    return F.col("quantity") * F.col("unit_price_at_sale")


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue at the price charged, ties to the smaller id."""
    per_product = lines.groupBy("product_id").agg(
        F.sum(_line_revenue()).cast(S.MONEY_SUM).alias("product_revenue")
    )
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "product_revenue")
        .orderBy(F.desc_nulls_last("product_revenue"), F.asc("product_id"))
        .limit(k)
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH sold AS (SELECT product_id, sum(unit_price_at_sale * quantity) AS measure FROM order_items GROUP BY ALL)
SELECT product_id, product_name, measure::DECIMAL(38,2) AS product_revenue
FROM products JOIN sold USING (product_id)
ORDER BY measure DESC NULLS LAST, product_id
LIMIT 10
"""


def price_deviation_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines sold at a price other than the product's list price.

    The deviation filter runs right after the join, so only deviating lines
    reach the de-duplicating shuffle.  Raw lines meet products here: a hot
    product is absorbed by broadcasting the product table when its measured
    size allows, or by adaptive execution's skew-join split otherwise.
    """
    joined = lines.join(products.select("product_id", "unit_price"), "product_id")
    return (
        joined.where(F.col("unit_price_at_sale") != F.col("unit_price"))
        .select(
            "order_item_id",
            "product_id",
            "unit_price",
            "unit_price_at_sale",
            (F.col("unit_price_at_sale") - F.col("unit_price")).cast("decimal(11,2)").alias("difference"),
        )
        .dropDuplicates(["order_item_id"])
    )


PRICE_DEVIATION_LINES_SQL = """
SELECT DISTINCT oi.order_item_id, oi.product_id, p.unit_price, oi.unit_price_at_sale,
       CAST(oi.unit_price_at_sale - p.unit_price AS DECIMAL(11,2)) AS difference
FROM order_items oi JOIN products p ON p.product_id = oi.product_id
WHERE oi.unit_price_at_sale <> p.unit_price ORDER BY 1
"""


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products on no order line, whatever the line's quantity."""
    return products.join(lines.select("product_id").distinct(), "product_id", "left_anti").orderBy("product_id")


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, unit_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.product_id = p.product_id) ORDER BY 1
"""


def products_without_recipe(products: DataFrame, recipe: DataFrame) -> DataFrame:
    """Products with no recipe rows, whose sales use no tracked ingredient."""
    return products.join(recipe.select("product_id"), "product_id", "left_anti").orderBy("product_id")


PRODUCTS_WITHOUT_RECIPE_SQL = """
SELECT product_id, product_name, unit_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_recipe r WHERE r.product_id = p.product_id) ORDER BY 1
"""


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names shared by several products once outer whitespace and case are ignored."""
    return (
        products.groupBy(strip_lower("product_name").alias("name_form"))
        .agg(F.count(F.lit(1)).alias("products"), F.min("product_id").alias("first_product_id"))
        .where(F.col("products") >= 2)
        .orderBy("name_form")
    )


_WS = WHITESPACE_CLASS

DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT lower(regexp_replace(product_name, '^{_WS}+|{_WS}+$', '', 'g')) AS name_form,
       count(*) AS products, min(product_id) AS first_product_id
FROM products GROUP BY 1 HAVING count(*) >= 2 ORDER BY 1
"""


def _dated_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with their order's date; lines of missing or undated orders drop out.

    The join key is the order id, one order per key on the orders side; an
    order with very many lines is split by adaptive execution's skew join.
    """
    return lines.join(
        _dated(orders).select("order_id", "order_date"), "order_id"
    )


def first_last_sale_per_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest and latest sale and the number of distinct orders per product.

    Lines are shuffled once on order_id and reduced there to distinct
    (order, product) pairs; the join with orders reuses that partitioning.
    """
    pairs = lines_by_order(lines, "product_id").distinct()
    return (
        _dated_lines(pairs, orders)
        .groupBy("product_id")
        .agg(
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


FIRST_LAST_SALE_PER_PRODUCT_SQL = """
SELECT oi.product_id, min(o.order_date) AS first_sale, max(o.order_date) AS last_sale,
       count(DISTINCT oi.order_id) AS orders
FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def product_sales_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per product per calendar month (lines as stored)."""
    dated = _dated_lines(lines, orders)
    return (
        dated.groupBy(
            C.year("order_date").alias("year"), C.month("order_date").alias("month"), "product_id"
        )
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(_line_revenue()).cast(S.MONEY_SUM).alias("revenue"),
        )
    )


PRODUCT_SALES_BY_MONTH_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       oi.product_id, CAST(sum(oi.quantity) AS BIGINT) AS units,
       CAST(sum(oi.quantity * oi.unit_price_at_sale) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def approx_distinct_products_by_month(orders: DataFrame, lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per year and month (HyperLogLog++, ``rsd`` standard error)."""
    dated = _dated_lines(lines.select("order_id", "product_id"), orders)
    return (
        dated.groupBy(C.year("order_date").alias("year"), C.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("product_id", rsd).alias("distinct_products"))
        .orderBy("year", "month")
    )


def approx_median_order_value_by_day(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median order total per date, rank error at most ``orders / accuracy``."""
    priced = _dated(orders).where(F.col("total_amount").isNotNull())
    return (
        priced.groupBy(C.order_day("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("total_amount", 0.5, accuracy).cast(S.MONEY).alias("median_value"),
        )
        .orderBy("order_day")
    )


# ---------------------------------------------------------------------------
# Ingredients
# ---------------------------------------------------------------------------


def _units_per_product(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys, "product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def _usage(units: DataFrame, recipe: DataFrame, *keys: str) -> DataFrame:
    """Recipe usage from units sold per product: units times amount, summed per ingredient."""
    return (
        units.join(recipe.select("product_id", "ingredient_id", "quantity_per_unit"), "product_id")
        .groupBy(*keys, "ingredient_id")
        .agg(F.sum(F.col("units") * F.col("quantity_per_unit")).cast(S.AMOUNT_SUM).alias("used"))
    )


def ingredient_usage(lines: DataFrame, recipe: DataFrame) -> DataFrame:
    """Total recipe usage per ingredient id over all lines as stored (modifications ignored).

    Units are summed per product before the recipe join, so the many-to-many
    recipe never multiplies the order-line table.
    """
    return _usage(_units_per_product(lines), recipe)


def top_ingredients(lines: DataFrame, recipe: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """The k ingredients most used by sold products, ties to the smaller id."""
    return (
        ingredient_usage(lines, recipe)
        .join(inventory.select("ingredient_id", "ingredient_name"), "ingredient_id")
        .select("ingredient_id", "ingredient_name", F.col("used").alias("total_quantity_used"))
        .orderBy(F.desc_nulls_last("total_quantity_used"), F.asc("ingredient_id"))
        .limit(k)
    )


TOP_INGREDIENTS_SQL = """
WITH sold AS (SELECT product_id, sum(quantity) AS units FROM order_items GROUP BY ALL),
used AS (
    SELECT ingredient_id, sum(units * quantity_per_unit) AS amount
    FROM product_recipe JOIN sold USING (product_id)
    GROUP BY ALL
)
SELECT ingredient_id, ingredient_name, amount::DECIMAL(38,1) AS total_quantity_used
FROM used JOIN inventory USING (ingredient_id)
ORDER BY amount DESC NULLS LAST, ingredient_id
LIMIT 10
"""


def stock_after_sales(inventory: DataFrame, recipe: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock left per ingredient after the recipe usage of every sold line; flags shortfalls."""
    used = ingredient_usage(lines, recipe)
    return (
        inventory.join(used, "ingredient_id", "left")
        .select(
            "ingredient_id",
            "ingredient_name",
            "on_hand_quantity",
            F.coalesce("used", F.lit(0).cast(S.AMOUNT_SUM)).alias("used"),
        )
        .withColumn("remaining", (F.col("on_hand_quantity") - F.col("used")).cast(S.AMOUNT_SUM))
        .withColumn("short", F.col("remaining") < F.lit(0))
        .orderBy("ingredient_id")
    )


STOCK_AFTER_SALES_SQL = """
WITH used AS (
  SELECT pr.ingredient_id, sum(oi.quantity * pr.quantity_per_unit) AS used
  FROM order_items oi JOIN product_recipe pr ON pr.product_id = oi.product_id GROUP BY 1)
SELECT i.ingredient_id, i.ingredient_name, i.on_hand_quantity,
       CAST(coalesce(u.used, 0) AS DECIMAL(38,1)) AS used,
       CAST(i.on_hand_quantity - coalesce(u.used, 0) AS DECIMAL(38,1)) AS remaining,
       i.on_hand_quantity - coalesce(u.used, 0) < 0 AS short
FROM inventory i LEFT JOIN used u ON u.ingredient_id = i.ingredient_id ORDER BY 1
"""


def ingredient_usage_by_month(orders: DataFrame, lines: DataFrame, recipe: DataFrame) -> DataFrame:
    """Recipe usage per ingredient per calendar month of sale."""
    dated = _dated_lines(lines.select("order_id", "product_id", "quantity"), orders)
    units = _units_per_product(
        dated.select(
            C.year("order_date").alias("year"), C.month("order_date").alias("month"), "product_id", "quantity"
        ),
        "year",
        "month",
    )
    return _usage(units, recipe, "year", "month")


INGREDIENT_USAGE_BY_MONTH_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       pr.ingredient_id, CAST(sum(oi.quantity * pr.quantity_per_unit) AS DECIMAL(38,1)) AS used
FROM order_items oi
JOIN shop_orders o ON o.order_id = oi.order_id
JOIN product_recipe pr ON pr.product_id = oi.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def modification_summary(modifications: DataFrame) -> DataFrame:
    """Modifications per type (as stored) and ingredient, with exact change sums."""
    return (
        modifications.groupBy("modification_type", "ingredient_id")
        .agg(
            F.count(F.lit(1)).alias("modifications"),
            F.sum("quantity_change").cast(S.AMOUNT_SUM).alias("quantity_change_sum"),
            F.sum("price_change").cast(S.MONEY_SUM).alias("price_change_sum"),
        )
        .orderBy("modification_type", "ingredient_id")
    )


MODIFICATION_SUMMARY_SQL = """
SELECT modification_type, ingredient_id, count(*) AS modifications,
       CAST(sum(quantity_change) AS DECIMAL(38,1)) AS quantity_change_sum,
       CAST(sum(price_change) AS DECIMAL(38,2)) AS price_change_sum
FROM modifications GROUP BY 1, 2 ORDER BY 1, 2
"""

# ---------------------------------------------------------------------------
# Staff
# ---------------------------------------------------------------------------


def _per_employee(orders: DataFrame, *keys) -> DataFrame:
    return orders.where(F.col("employee_id").isNotNull()).groupBy("employee_id", *keys).agg(
        F.count(F.lit(1)).alias("orders_handled"),
        F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue_processed"),
    )


def cashier_performance(orders: DataFrame, employees: DataFrame, role: str = "Cashier") -> DataFrame:
    """Orders and revenue per employee of the exact ``role``, highest revenue first.

    Orders are summed per employee id first; the role filter then meets one
    row per employee, so a busy cashier never skews a join.
    """
    staff = employees.where(F.col("role") == F.lit(role)).select("employee_id", "role")
    return (
        _per_employee(orders)
        .join(staff, "employee_id")
        .select("employee_id", "role", "orders_handled", "revenue_processed")
        .orderBy(F.desc_nulls_last("revenue_processed"), F.asc("employee_id"))
    )


CASHIER_PERFORMANCE_SQL = """
WITH taken AS (
    SELECT employee_id, count(*) AS n, sum(total_amount) AS amount FROM shop_orders GROUP BY ALL
)
SELECT staff.employee_id, staff.role, taken.n AS orders_handled, taken.amount::DECIMAL(38,2) AS revenue_processed
FROM taken JOIN employees AS staff USING (employee_id)
WHERE staff.role = 'Cashier'
ORDER BY taken.amount DESC NULLS LAST, staff.employee_id
"""


def low_revenue_cashiers(
    orders: DataFrame, employees: DataFrame, threshold: float | str = "240000.00", role: str = "Cashier"
) -> DataFrame:
    """Rows of ``cashier_performance`` whose revenue is strictly below ``threshold``."""
    limit = F.lit(str(threshold)).cast(S.MONEY_SUM)
    return cashier_performance(orders, employees, role).where(F.col("revenue_processed") < limit)


LOW_REVENUE_CASHIERS_SQL = """
WITH taken AS (
    SELECT employee_id, count(*) AS n, sum(total_amount) AS amount FROM shop_orders GROUP BY ALL
)
SELECT staff.employee_id, staff.role, taken.n AS orders_handled, taken.amount::DECIMAL(38,2) AS revenue_processed
FROM taken JOIN employees AS staff USING (employee_id)
WHERE staff.role = 'Cashier' AND taken.amount < 240000
ORDER BY taken.amount DESC NULLS LAST, staff.employee_id
"""


def cashier_revenue_by_month(orders: DataFrame, employees: DataFrame, role: str = "Cashier") -> DataFrame:
    """Orders and revenue per cashier per calendar month."""
    staff = employees.where(F.col("role") == F.lit(role)).select("employee_id")
    monthly = _per_employee(
        _dated(orders).select(
            "employee_id",
            "total_amount",
            C.year("order_date").alias("year"),
            C.month("order_date").alias("month"),
        ),
        "year",
        "month",
    )
    return monthly.join(staff, "employee_id", "left_semi").orderBy("employee_id", "year", "month")


CASHIER_REVENUE_BY_MONTH_SQL = """
SELECT o.employee_id, CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(month(o.order_date) AS INTEGER) AS month, count(*) AS orders_handled,
       CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue_processed
FROM shop_orders o JOIN employees e ON e.employee_id = o.employee_id
WHERE e.role = 'Cashier' AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def cashier_roster_check(orders: DataFrame) -> DataFrame:
    """Dates whose orders carry more than one distinct employee id.

    Two aggregation steps (per date and employee, then per date) instead of a
    distinct count, so each step stays a partial-then-final hash aggregate.
    """
    per_pair = _dated(orders).groupBy(C.order_day("order_date").alias("order_day"), "employee_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_pair.groupBy("order_day")
        .agg(F.count("employee_id").alias("employees"), F.sum("n").cast("bigint").alias("orders"))
        .where(F.col("employees") > 1)
        .orderBy("order_day")
    )


CASHIER_ROSTER_CHECK_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT employee_id) AS employees, count(*) AS orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
HAVING count(DISTINCT employee_id) > 1 ORDER BY 1
"""

# ---------------------------------------------------------------------------
# Orders and their lines
# ---------------------------------------------------------------------------


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per order_item_id; stored copies of a line are identical."""
    return spread(lines, "order_item_id").dropDuplicates(["order_item_id"])


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their distinct lines."""
    totals = line_totals_per_order(lines).withColumn("line_total", F.col("line_total").cast(S.MONEY_SUM))
    return (
        orders.select("order_id", "total_amount")
        .join(totals, "order_id", "left")
        .withColumn("line_total", F.coalesce("line_total", F.lit(0).cast(S.MONEY_SUM)))
        .where(F.col("total_amount") != F.col("line_total"))
        .select(
            "order_id",
            "total_amount",
            "line_total",
            (F.col("total_amount") - F.col("line_total")).cast(S.MONEY_SUM).alias("difference"),
        )
    )


RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, sum(quantity * unit_price_at_sale) AS line_total FROM l GROUP BY 1)
SELECT o.order_id, o.total_amount, CAST(coalesce(t.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(o.total_amount - coalesce(t.line_total, 0) AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.total_amount <> coalesce(t.line_total, 0) ORDER BY 1
"""


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose id appears on no order line."""
    return orders.join(lines.select("order_id"), "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, order_date, total_amount, employee_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_id = o.order_id) ORDER BY 1
"""


def order_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many orders have each number of distinct lines (0 for none)."""
    ids = lines_by_order(lines, "order_item_id").distinct()
    sizes = ids.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        orders.select("order_id")
        .join(sizes, "order_id", "left")
        .groupBy(F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("line_count")
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1)
SELECT CAST(coalesce(s.n, 0) AS BIGINT) AS line_count, count(*) AS orders
FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id GROUP BY 1 ORDER BY 1
"""


def late_staged_orders(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct staged orders dated at or before the newest loaded order.

    The newest loaded time is a scalar subquery, so no row reaches the driver.
    """
    latest = orders.select(F.max("order_date")).scalar()
    return (
        staged.where(F.col("order_date").isNotNull() & (F.col("order_date") <= latest))
        .distinct()
        .withColumn("days_late", F.datediff(F.to_date(latest), F.to_date("order_date")).cast("int"))
    )


LATE_STAGED_ORDERS_SQL = """
WITH m AS (SELECT max(order_date) AS latest FROM shop_orders)
SELECT DISTINCT s.order_id, s.order_date, s.total_amount,
       CAST(CAST(m.latest AS DATE) - CAST(s.order_date AS DATE) AS INTEGER) AS days_late
FROM staged_orders s, m
WHERE s.order_date IS NOT NULL AND s.order_date <= m.latest ORDER BY 1, 2, 3
"""


# Distinct products in one order above which its pairs are split over several tasks.
HOT_BASKET = 2000


def top_product_pairs(lines: DataFrame, k: int = 20, hot_basket: int = HOT_BASKET) -> DataFrame:
    """The k pairs of different products bought together in the most orders.

    Lines are shuffled once on order_id and reduced to each order's distinct
    products.  Each order's products are then paired on the order id
    (product_a < product_b).  An order with more than ``hot_basket`` distinct
    products is split: its ``product_a`` side into ``s`` hashed parts and its
    ``product_b`` side copied to each part, so its pairs are formed in ``s``
    tasks of bounded size instead of one.  Pair counts are partial-aggregated
    before their shuffle.
    """
    # Filtering NULL keys up front keeps every branch's plan identical, so the
    # one shuffle of lines is reused by all of them.
    keyed = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    basket = lines_by_order(keyed, "product_id").distinct()
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    sized = basket.join(sizes, "order_id").withColumn(
        "_parts", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(hot_basket))).cast("int")
    )
    a = sized.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int").alias("_part"),
    )
    b = sized.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"),
    )
    tasks = task_count(lines)
    if tasks:
        a, b = (spread(side, "order_id", "_part", tasks=tasks) for side in (a, b))
    return (
        a.join(b, ["order_id", "_part"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("product_a"), F.asc("product_b"))
        .limit(k)
    )


TOP_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 20
"""


# ---------------------------------------------------------------------------
# Order details
# ---------------------------------------------------------------------------


def order_details(
    orders: DataFrame, employees: DataFrame, lines: DataFrame, products: DataFrame, modifications: DataFrame
) -> DataFrame:
    """Each order with its employee, its lines with their products, and the lines' modifications.

    One row per order, line and modification: an order without lines has one
    row with empty line fields, a line without modifications one row with
    empty modification fields.  The result is a chain of left joins on keys,
    kept flat rather than nested so that no order or line is gathered into one
    value, however many lines it has.  Stored copies of a line count once.

    Lines meet their modifications where their copies are removed, on the
    line id, and names come last, so that no name or modification is shuffled
    more often than its order id requires.
    """
    staff = employees.select("employee_id", F.col("name").alias("employee_name"), "role")
    mods = modifications.select(
        "order_item_id", "modification_id", "ingredient_id", "modification_type", "quantity_change", "price_change"
    )
    items = distinct_lines(lines).join(mods, "order_item_id", "left")
    tasks = task_count(orders, lines)
    if tasks:
        orders, items = (spread(side, "order_id", tasks=tasks) for side in (orders, items))
    return (
        orders.join(items, "order_id", "left")
        .join(staff, "employee_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "order_id",
            "order_date",
            "total_amount",
            "employee_id",
            "employee_name",
            "role",
            "order_item_id",
            "product_id",
            "product_name",
            "quantity",
            "unit_price_at_sale",
            "modification_id",
            "ingredient_id",
            "modification_type",
            "quantity_change",
            "price_change",
        )
    )


ORDER_DETAILS_SQL = """
SELECT o.order_id, o.order_date, o.total_amount, o.employee_id, e.name AS employee_name, e.role,
       l.order_item_id, l.product_id, p.product_name, l.quantity, l.unit_price_at_sale,
       m.modification_id, m.ingredient_id, m.modification_type, m.quantity_change, m.price_change
FROM shop_orders o
LEFT JOIN employees e ON e.employee_id = o.employee_id
LEFT JOIN (SELECT DISTINCT * FROM order_items) l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN modifications m ON m.order_item_id = l.order_item_id
"""


# ---------------------------------------------------------------------------
# Baskets and customisation
# ---------------------------------------------------------------------------


def basket_size_by_weekday(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean distinct lines and units per order, by ISO weekday of the order date.

    Each line id counts once; orders without lines count as empty baskets.
    Lines are collapsed per order on one order_id shuffle, then joined to the
    dated orders.
    """
    per_line = lines_by_order(lines, "order_item_id", "quantity").groupBy("order_id", "order_item_id").agg(
        F.first("quantity").alias("quantity")
    )
    per_order = per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units")
    )
    dated = _dated(orders).select("order_id", C.iso_dow("order_date").alias("iso_dow"))
    return (
        dated.join(per_order, "order_id", "left")
        .groupBy("iso_dow")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum(F.coalesce("_lines", F.lit(0))).cast("double") / F.count(F.lit(1))).alias("avg_lines"),
            (F.sum(F.coalesce("_units", F.lit(0))).cast("double") / F.count(F.lit(1))).alias("avg_units"),
        )
        .orderBy("iso_dow")
    )


BASKET_SIZE_BY_WEEKDAY_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, quantity FROM order_items),
p AS (SELECT order_id, count(*) AS n, coalesce(sum(quantity), 0) AS u FROM l GROUP BY 1)
SELECT CAST(isodow(o.order_date) AS INTEGER) AS iso_dow, count(*) AS orders,
       CAST(sum(coalesce(p.n, 0)) AS DOUBLE) / count(*) AS avg_lines,
       CAST(sum(coalesce(p.u, 0)) AS DOUBLE) / count(*) AS avg_units
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def modification_rate_by_product(lines: DataFrame, modifications: DataFrame) -> DataFrame:
    """Per product: distinct lines, lines with at least one modification, and their share.

    Modifications are first reduced to the distinct line ids they touch, so a
    line with many changes counts once and the join stays one row per line.
    """
    modified = modifications.select("order_item_id").distinct().withColumn("_modified", F.lit(1))
    per_line = spread(lines.select("order_item_id", "product_id"), "order_item_id").distinct()
    return (
        per_line.join(modified, "order_item_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_modified").alias("modified_lines"),
        )
        .withColumn("modified_share", F.col("modified_lines").cast("double") / F.col("lines"))
        .orderBy("product_id")
    )


MODIFICATION_RATE_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, product_id FROM order_items),
m AS (SELECT DISTINCT order_item_id FROM modifications)
SELECT l.product_id, count(*) AS lines, count(m.order_item_id) AS modified_lines,
       CAST(count(m.order_item_id) AS DOUBLE) / count(*) AS modified_share
FROM l LEFT JOIN m ON m.order_item_id = l.order_item_id GROUP BY 1 ORDER BY 1
"""


def cashier_hourly_throughput(orders: DataFrame, employees: DataFrame, role: str = "Cashier") -> DataFrame:
    """Per cashier and hour of day: orders, revenue, days worked in that hour and orders per such day.

    Two grouping steps (per cashier, hour and date, then per cashier and
    hour) give the distinct-day count without a distinct aggregate; orders
    are reduced before they meet the employees table.
    """
    staff = employees.where(F.col("role") == F.lit(role)).select("employee_id")
    per_day = (
        _dated(orders)
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", C.hour("order_date").alias("hour"), C.order_day("order_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue"))
    )
    return (
        per_day.groupBy("employee_id", "hour")
        .agg(
            F.sum("_orders").cast("bigint").alias("orders"),
            F.sum("_revenue").cast(S.MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("days"),
        )
        .withColumn("orders_per_day", F.col("orders").cast("double") / F.col("days"))
        .join(staff, "employee_id", "left_semi")
        .orderBy("employee_id", "hour")
    )


CASHIER_HOURLY_THROUGHPUT_SQL = """
SELECT o.employee_id, CAST(hour(o.order_date) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT CAST(o.order_date AS DATE)) AS days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(o.order_date AS DATE)) AS orders_per_day
FROM shop_orders o
WHERE o.order_date IS NOT NULL
  AND o.employee_id IN (SELECT employee_id FROM employees WHERE role = 'Cashier')
GROUP BY 1, 2 ORDER BY 1, 2
"""
