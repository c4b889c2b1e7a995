"""Keep the stored sales summary current as batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.jobs.load import loadable_batch
from steeped.plans import summary as P
from steeped.session import materialize, work_path
from steeped.sources.tables import read_table

#: The part that covers the history the summary began with.
HISTORY = "history"


def store_summary(orders: DataFrame, lines: DataFrame, store: str) -> None:
    """Begin a summary in the new folder ``store`` with the history's sales, and note lines that still lack their order."""
    P.sales_part(orders, lines).write.mode("overwrite").parquet(f"{store}/parts/part={HISTORY}")
    P.lines_without_order(lines, orders).write.mode("overwrite").parquet(f"{store}/waiting")


def add_batch(orders: DataFrame, lines: DataFrame, store: str) -> str:
    """Add a batch of new orders and their lines to the summary in ``store``; returns the name of its part.

    Neither the history nor earlier parts are read or written.  A batch's part
    is named for its rows, so adding it again, or after a failure, writes the
    same part anew and counts nothing twice.
    """
    spark = orders.sparkSession
    rows = orders.select(F.xxhash64(*orders.columns).alias("h")).unionAll(lines.select(F.xxhash64(*lines.columns, F.lit("line"))))
    found = rows.agg(F.count("h").alias("rows"), F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0)).alias("sum")).first()
    name = f"batch-{found['rows']}-{found['sum']}"
    waiting = spark.read.schema(S.ORDER_ITEMS).parquet(f"{store}/waiting")
    P.sales_part(orders, lines, waiting).write.mode("overwrite").parquet(f"{store}/parts/part={name}")
    return name


def read_summary(spark: SparkSession, store: str, batch: str | None = None) -> DataFrame:
    """The summary as it stands, marking the dates and products that ``batch`` sold."""
    return P.summary_of(spark.read.schema(P.PARTS).parquet(f"{store}/parts"), batch)


def refresh_sales_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sales per date and product after the staged batch, from the summary in ``store``.

    Without ``store``, one is first made of the history under ``root``.
    """
    if store is None:
        store = work_path(spark, "sales-summary")
        store_summary(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"), store)
    orders, lines = (materialize(rows, "summary-batch") for rows in loadable_batch(spark, root))
    return read_summary(spark, store, add_batch(orders, lines, store))
