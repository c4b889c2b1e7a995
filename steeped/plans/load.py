"""Loading batches into the model tables: cashier rosters, validation, all-or-nothing writes.

A load checks the whole batch with aggregate jobs whose results are a handful
of counts, and only then writes: dimensions first, then order headers, then
order lines, so readers never see a line without its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.functions.draws import keyed_draw
from steeped.operators.merges import held_rows
from steeped.operators.sequence import assign_dense_ids
from steeped.operators.spread import spread, task_count
from steeped.session import materialize


class NoCashier(RuntimeError):
    """A roster was asked for but no employee has the cashier role."""


def daily_roster(days: DataFrame, employees: DataFrame, seed: int = 42, role: str = "Cashier") -> DataFrame:
    """One employee of the exact ``role`` per date, drawn uniformly from ``seed``.

    Instead of pairing every date with every cashier, cashiers are numbered
    1..n (a distributed dense numbering), each date draws a number from a keyed
    hash of (seed, date), and an equi-join on that number fetches the cashier.
    With no cashier ``NoCashier`` is raised.
    """
    cashiers = employees.where(F.col("role") == F.lit(role)).select("employee_id").distinct()
    numbered = assign_dense_ids(cashiers, ["employee_id"], id_col="_cashier_no")
    if numbered.isEmpty():
        raise NoCashier(f"no employee has the role {role!r}")
    n = numbered.select(F.count(F.lit(1))).scalar()
    pick = F.lit(1) + F.pmod(keyed_draw(seed, "cashier", F.col("day")), n)
    drawn = days.select("day").distinct().select("day", pick.cast("bigint").alias("_cashier_no"))
    return drawn.join(numbered, "_cashier_no").select("day", "employee_id")


def assign_daily_cashier(orders_stage: DataFrame, employees: DataFrame, seed: int = 42) -> DataFrame:
    """Give each staged order (with a date) the one cashier drawn for its date.

    The roster is written first, so that Spark knows its size and sends it to
    the orders if it is small, instead of shuffling them by date.
    """
    dated = orders_stage.where(F.col("order_date").isNotNull()).withColumn("day", F.to_date("order_date"))
    roster = materialize(daily_roster(dated.select("day"), employees, seed), "roster")
    return dated.join(roster, "day").select(*S.SHOP_ORDERS.fieldNames())


ASSIGN_DAILY_CASHIER_SQL = """
WITH c AS (SELECT employee_id, row_number() OVER (ORDER BY employee_id) AS no
           FROM (SELECT DISTINCT employee_id FROM employees WHERE role = 'Cashier')),
n AS (SELECT count(*) AS n FROM c),
d AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM staged_orders WHERE order_date IS NOT NULL),
r AS (SELECT d.day, 1 + (('0x' || substr(md5(concat_ws('|', '42', 'cashier', CAST(d.day AS VARCHAR))), 1, 15))::BIGINT
                         % n.n) AS no FROM d, n)
SELECT s.order_id, s.order_date, s.total_amount, c.employee_id
FROM staged_orders s JOIN r ON CAST(s.order_date AS DATE) = r.day JOIN c ON c.no = r.no
"""


# ---------------------------------------------------------------------------
# Row-level validation of a batch
# ---------------------------------------------------------------------------


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _key_multiplicity(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``_key_rows``: how many rows share the row's (non-NULL) key."""
    counts = df.where(~_any([F.col(k).isNull() for k in keys])).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_key_rows")
    )
    return df.join(counts, keys, "left")


def _has_parent(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left")


def dimension_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each dimension table that break a rule (a row breaking several counts once).

    Rules: no NULL in any column; no primary key held by more than one row;
    recipe products and ingredients exist; roles are exactly Cashier or Manager.
    """
    parts = []
    for name in S.DIMENSION_TABLES:
        df = tables[name]
        keys = list(S.PRIMARY_KEYS[name])
        flagged = _key_multiplicity(df, keys)
        bad = _any([F.col(c).isNull() for c in df.columns]) | (F.coalesce(F.col("_key_rows"), F.lit(0)) > 1)
        if name == "product_recipe":
            flagged = _has_parent(flagged, "product_id", tables["products"], "product_id", "_p")
            flagged = _has_parent(flagged, "ingredient_id", tables["inventory"], "ingredient_id", "_i")
            bad = bad | F.col("_p").isNull() | F.col("_i").isNull()
        if name == "employees":
            bad = bad | ~F.coalesce(F.col("role").isin(*S.EMPLOYEE_ROLES), F.lit(False))
        parts.append(
            flagged.agg(F.count_if(bad).cast("bigint").alias("violations"), F.count(F.lit(1)).alias("_rows")).select(
                F.lit(name).alias("table_name"), "violations", "_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_key(staged: DataFrame, stored: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows and the stored ids, both dealt by ``key`` if the batch is large.

    A small batch is left as it is, so that it can be sent to the stored table.
    """
    ids = stored.select(key)
    if not task_count(staged):
        return staged, ids
    tasks = task_count(staged, stored)
    return spread(staged, key, tasks=tasks), spread(ids, key, tasks=tasks)


def quarantine_orders(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct staged order row with its copies and the first reason it cannot load.

    Reasons in order: ``null_field``, ``conflicting_id`` (another distinct
    staged row has the id), ``id_exists`` (id already loaded); NULL = accepted.
    """
    cols = S.STAGED_ORDERS.fieldNames()
    staged, stored = _by_key(staged, orders, "order_id")
    distinct = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias("_variants"))
    loaded = held_rows(stored, distinct, ["order_id"]).distinct().withColumn("_loaded", F.lit(True))
    flagged = distinct.join(variants, "order_id", "left").join(loaded, "order_id", "left")
    reason = (
        F.when(_any([F.col(c).isNull() for c in cols]), F.lit("null_field"))
        .when(F.col("_variants") > 1, F.lit("conflicting_id"))
        .when(F.col("_loaded"), F.lit("id_exists"))
    )
    return flagged.select(*cols, "copies", reason.alias("reason"))


def quarantine_lines(
    staged_lines: DataFrame, accepted_orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Each distinct staged line with its copies and the first reason it cannot load.

    Reasons in order: ``null_field``, ``conflicting_id``, ``id_exists``,
    ``unknown_order`` (order not accepted), ``unknown_product``; NULL = accepted.
    """
    cols = S.ORDER_ITEMS.fieldNames()
    staged_lines, stored = _by_key(staged_lines, lines, "order_item_id")
    distinct = staged_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = distinct.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_variants"))
    held = held_rows(stored, distinct, ["order_item_id"])
    loaded = held.distinct().withColumn("_loaded", F.lit(True))
    ok_orders = accepted_orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    known = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    flagged = (
        distinct.join(variants, "order_item_id", "left")
        .join(loaded, "order_item_id", "left")
        .join(ok_orders, "order_id", "left")
        .join(known, "product_id", "left")
    )
    reason = (
        F.when(_any([F.col(c).isNull() for c in cols]), F.lit("null_field"))
        .when(F.col("_variants") > 1, F.lit("conflicting_id"))
        .when(F.col("_loaded"), F.lit("id_exists"))
        .when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
        .when(F.col("_product_ok").isNull(), F.lit("unknown_product"))
    )
    return flagged.select(*cols, "copies", reason.alias("reason"))


def _already_stored(staged: DataFrame, stored: DataFrame, key: str, resumed: bool) -> DataFrame:
    """Staged rows whose ``key`` is stored; in a resumed load, only those that differ from the stored row."""
    held = held_rows(stored.select(*staged.columns), staged, [key])
    rows = staged.subtract(held) if resumed else staged
    return rows.join(held.select(key), key, "left_semi")


def batch_problems(
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products_after: DataFrame,
    employees: DataFrame,
    resumed: bool = False,
) -> DataFrame:
    """Counts of every reason a sales batch is rejected, as (problem, rows); empty when valid.

    A ``resumed`` load may hold rows that are already stored with the same values.
    """
    o_cols, l_cols = S.STAGED_ORDERS.fieldNames(), S.ORDER_ITEMS.fieldNames()
    staged_orders, staged_lines = staged_orders.select(*o_cols), staged_lines.select(*l_cols)
    checks = [
        staged_orders.where(_any([F.col(c).isNull() for c in o_cols])).select(F.lit("order_null_field").alias("problem")),
        staged_lines.where(_any([F.col(c).isNull() for c in l_cols])).select(F.lit("line_null_field").alias("problem")),
        staged_orders.groupBy("order_id").count().where(F.col("count") > 1).select(F.lit("order_repeated_id").alias("problem")),
        staged_lines.groupBy("order_item_id").count().where(F.col("count") > 1).select(F.lit("line_repeated_id").alias("problem")),
        _already_stored(staged_orders, orders, "order_id", resumed).select(F.lit("order_id_exists").alias("problem")),
        _already_stored(staged_lines, lines, "order_item_id", resumed).select(F.lit("line_id_exists").alias("problem")),
        staged_lines.join(staged_orders.select("order_id"), "order_id", "left_anti").select(F.lit("line_unknown_order").alias("problem")),
        staged_lines.join(products_after.select("product_id"), "product_id", "left_anti").select(F.lit("line_unknown_product").alias("problem")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    problems = out.groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))
    cashiers = employees.where(F.col("role") == F.lit("Cashier")).agg(F.count(F.lit(1)).alias("n"))
    no_cashier = cashiers.where(F.col("n") == 0).select(F.lit("no_cashier").alias("problem"), F.lit(1).cast("bigint").alias("rows"))
    return problems.unionByName(no_cashier)


QUARANTINE_STAGED_ORDERS_SQL = """
WITH d AS (SELECT order_id, order_date, total_amount, count(*) AS copies FROM staged_orders GROUP BY ALL),
v AS (SELECT order_id, count(*) AS variants FROM d GROUP BY 1)
SELECT d.order_id, d.order_date, d.total_amount, d.copies,
       CASE WHEN d.order_id IS NULL OR d.order_date IS NULL OR d.total_amount IS NULL THEN 'null_field'
            WHEN v.variants > 1 THEN 'conflicting_id'
            WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id) THEN 'id_exists' END AS reason
FROM d LEFT JOIN v ON v.order_id = d.order_id
ORDER BY 1, 2, 3
"""

QUARANTINE_STAGED_LINES_SQL = f"""
WITH q AS ({QUARANTINE_STAGED_ORDERS_SQL.replace("ORDER BY 1, 2, 3", "")}),
ok AS (SELECT DISTINCT order_id FROM q WHERE reason IS NULL),
d AS (SELECT order_item_id, order_id, product_id, quantity, unit_price_at_sale, count(*) AS copies
      FROM staged_order_items GROUP BY ALL),
v AS (SELECT order_item_id, count(*) AS variants FROM d GROUP BY 1)
SELECT d.*,
       CASE WHEN d.order_item_id IS NULL OR d.order_id IS NULL OR d.product_id IS NULL OR d.quantity IS NULL
                 OR d.unit_price_at_sale IS NULL THEN 'null_field'
            WHEN v.variants > 1 THEN 'conflicting_id'
            WHEN EXISTS (SELECT 1 FROM order_items x WHERE x.order_item_id = d.order_item_id) THEN 'id_exists'
            WHEN d.order_id NOT IN (SELECT order_id FROM ok) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) THEN 'unknown_product'
       END AS reason
FROM d LEFT JOIN v ON v.order_item_id = d.order_item_id
ORDER BY 1, 2, 3, 4, 5
"""
