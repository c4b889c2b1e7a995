"""The stored history as a whole: rows that keep all constraints together, and sales stored by date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators.spread import spread, task_count

ORDER_DAY = "order_day"


def _own_fault(table: str) -> Column:
    """Why a row breaks a rule by itself: ``null_field``, ``bad_enum`` or null."""
    nulls, wrong = F.lit(False), F.lit(False)
    for column in S.required_columns(table):
        nulls = nulls | F.col(column).isNull()
    for (name, column), allowed in S.ENUMS.items():
        if name == table:
            wrong = wrong | ~F.col(column).isin(*allowed)
    return F.when(nulls, F.lit("null_field")).when(wrong, F.lit("bad_enum"))


def with_reasons(table: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct ``rows`` of a model table with the first ``reason`` to reject each, null if it is accepted.

    Reasons in order: ``null_field``, ``bad_enum``, ``missing_parent`` (a linked
    row is not stored) and ``rejected_parent``.  ``parents`` holds the linked
    tables with their own reasons.  A key that several parent rows share is
    good if one of them is accepted.  Rows are dealt by their link to another
    table of sales, so that finding copies and that parent takes one shuffle.
    """
    sales_links = {c: p for child, c, p, _ in S.FOREIGN_KEYS if child == table and p not in S.DIMENSION_TABLES}
    tasks = task_count(rows, *(parents[p] for p in sales_links.values()))
    dealt = spread(rows.select(*S.MODEL_TABLES[table].fieldNames()), [*sales_links, *S.PRIMARY_KEYS[table]][0], tasks=tasks)
    rows = dealt.distinct().withColumn("_fault", _own_fault(table))
    missing, rejected = F.lit(False), F.lit(False)
    for i, (child, column, parent, key) in enumerate(S.FOREIGN_KEYS):
        if child == table:
            good = F.max(F.col("reason").isNull()).alias(f"_good{i}")
            keys = parents[parent].select(F.col(key).alias(column), "reason")
            if tasks and column in sales_links:
                keys = spread(keys, column, tasks=tasks)
            rows = rows.join(keys.groupBy(column).agg(good), column, "left")
            missing, rejected = missing | F.col(f"_good{i}").isNull(), rejected | ~F.col(f"_good{i}")
    reason = F.when(missing, F.lit("missing_parent")).when(rejected, F.lit("rejected_parent"))
    return rows.select(*S.MODEL_TABLES[table].fieldNames(), F.coalesce("_fault", reason).alias("reason"))


def rejected_keys(table: str, marked: DataFrame) -> DataFrame:
    """``table_name``, ``row_id``, ``recipe_ingredient_id`` and ``reason`` of a table's rejected rows."""
    first, *more = S.PRIMARY_KEYS[table]
    second = F.col(more[0]) if more else F.lit(None).cast("bigint")
    return marked.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(first).alias("row_id"), second.alias("recipe_ingredient_id"), "reason"
    )


def _quarantine_sql() -> str:
    """One ``WITH`` entry for each table in order of dependency, then the rejected keys of all."""
    parts, reports = [], []
    for table, schema in S.MODEL_TABLES.items():
        nulls = " OR ".join(f"{c} IS NULL" for c in S.required_columns(table))
        enums = [f"{c} NOT IN {allowed}" for (t, c), allowed in S.ENUMS.items() if t == table]
        links = [(c, p, k) for t, c, p, k in S.FOREIGN_KEYS if t == table]
        cases = [f"WHEN {nulls} THEN 'null_field'"] + [f"WHEN {e} THEN 'bad_enum'" for e in enums]
        cases += [f"WHEN {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) THEN 'missing_parent'" for c, p, k in links]
        cases += [
            f"WHEN {c} NOT IN (SELECT {k} FROM q_{p} WHERE reason IS NULL) THEN 'rejected_parent'" for c, p, k in links
        ]
        names = ", ".join(schema.fieldNames())
        parts.append(f"q_{table} AS MATERIALIZED (SELECT DISTINCT {names}, CASE {' '.join(cases)} END AS reason FROM {table})")
        key = (*S.PRIMARY_KEYS[table], "NULL::BIGINT")[:2]
        reports.append(
            f"SELECT '{table}' AS table_name, {key[0]} AS row_id, {key[1]} AS recipe_ingredient_id, reason "
            f"FROM q_{table} WHERE reason IS NOT NULL"
        )
    return f"WITH {', '.join(parts)} {' UNION ALL '.join(reports)}"


QUARANTINE_HISTORY_SQL = _quarantine_sql()


def by_day(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders and lines with the calendar date ``order_day`` of their order, null for lines without one."""
    dated = orders.withColumn(ORDER_DAY, F.to_date("order_date"))
    days = orders.groupBy("order_id").agg(F.to_date(F.min("order_date")).alias(ORDER_DAY))
    return dated, lines.join(days, "order_id", "left").select(*lines.columns, ORDER_DAY)


def daily_contents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ``order_day``, the number and total of its orders and of its lines."""
    revenue = F.sum(F.col("quantity") * F.col("unit_price_at_sale"))
    sums = {
        "orders": orders.groupBy(ORDER_DAY).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total")),
        "lines": lines.groupBy(ORDER_DAY).agg(F.count(F.lit(1)).alias("n"), revenue.alias("total")),
    }
    both = None
    for name, part in sums.items():
        part = part.select(ORDER_DAY, *(F.when(F.lit(name == x), F.col(c)).alias(f"{x}_{c}") for x in sums for c in ("n", "total")))
        both = part if both is None else both.unionByName(part)
    count = lambda name: F.coalesce(F.sum(f"{name}_n"), F.lit(0)).cast("bigint")
    total = lambda name: F.coalesce(F.sum(f"{name}_total"), F.lit(0)).cast(S.MONEY_SUM)
    return (
        both.groupBy(ORDER_DAY)
        .agg(
            count("orders").alias("orders"),
            total("orders").alias("order_total"),
            count("lines").alias("lines"),
            total("lines").alias("line_revenue"),
        )
        .orderBy(ORDER_DAY)
    )


DAILY_CONTENTS_SQL = """
WITH o AS (SELECT order_date::DATE AS order_day, count(*) AS orders, sum(total_amount) AS t FROM shop_orders GROUP BY 1),
l AS (SELECT s.order_date::DATE AS order_day, count(*) AS lines, sum(i.quantity * i.unit_price_at_sale) AS t
      FROM order_items i LEFT JOIN shop_orders s ON s.order_id = i.order_id GROUP BY 1)
SELECT coalesce(o.order_day, l.order_day) AS order_day, coalesce(o.orders, 0) AS orders,
       coalesce(o.t, 0)::DECIMAL(38,2) AS order_total, coalesce(l.lines, 0) AS lines,
       coalesce(l.t, 0)::DECIMAL(38,2) AS line_revenue
FROM o FULL JOIN l ON o.order_day IS NOT DISTINCT FROM l.order_day
"""
