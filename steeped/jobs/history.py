"""Jobs over the whole stored history: split off faulty rows, and store sales by date."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from steeped import schema as S
from steeped.plans import history as H
from steeped.session import materialize, work_path
from steeped.sources.tables import read_table, write_table

#: The two tables that are stored by date.
DATED_TABLES = ("shop_orders", "order_items")


def quarantine_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the seven model tables under ``root`` into rows that keep all constraints together and rejected rows.

    A row is also rejected if a row that it links to is, so faults spread from
    employees to their orders, lines and modifications.  Accepted rows, each
    once, are written as tables under ``<out>/accepted``, rejected ones with
    their reason under ``<out>/quarantine``.  Returns the rejected rows' keys.
    """
    out = out or work_path(spark, "history-quarantine")
    marked: dict[str, DataFrame] = {}
    for table in S.MODEL_TABLES:
        marked[table] = materialize(H.with_reasons(table, read_table(spark, root, table), marked), f"{table}-reasons")
        write_table(marked[table].where(F.col("reason").isNull()), f"{out}/accepted", table)
        marked[table].where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{table}.parquet")
    return reduce(DataFrame.unionByName, (H.rejected_keys(table, rows) for table, rows in marked.items()))


def _write_by_day(df: DataFrame, out: str, table: str, mode: str) -> None:
    """Write partitions by date.  Rows are dealt by date, and a date with very many of them to several tasks."""
    dealt = df.hint("rebalance", H.ORDER_DAY)
    dealt.write.mode(mode).partitionBy(H.ORDER_DAY).parquet(f"{out}/{table}.parquet")


def partition_sales_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the orders and lines under ``root`` by calendar date under ``out``; the old tables stay.

    Lines go with the date of their order, or under a null date without one.
    Returns the contents of each date as stored.
    """
    out = out or work_path(spark, "sales-by-day")
    for table, rows in zip(DATED_TABLES, H.by_day(*(read_table(spark, root, table) for table in DATED_TABLES))):
        _write_by_day(rows, out, table, "overwrite")
    return H.daily_contents(*(read_days(spark, out, table) for table in DATED_TABLES))


def add_batch_by_day(orders: DataFrame, lines: DataFrame, out: str) -> None:
    """Add a batch of new orders with all their lines to tables stored by date; files of other dates stay as they are."""
    for table, rows in zip(DATED_TABLES, H.by_day(orders, lines)):
        _write_by_day(rows, out, table, "append")


def read_days(spark: SparkSession, out: str, table: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """A table stored by date, or its rows from ``first`` to ``last``; only the files of those dates are opened."""
    rows = spark.read.schema(StructType([*S.TABLES[table], StructField(H.ORDER_DAY, DateType())])).parquet(f"{out}/{table}.parquet")
    if first is not None:
        rows = rows.where(F.col(H.ORDER_DAY) >= F.lit(first))
    return rows if last is None else rows.where(F.col(H.ORDER_DAY) <= F.lit(last))
