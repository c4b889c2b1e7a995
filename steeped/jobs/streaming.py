"""Streaming jobs: run a stream over a landing folder to the end of what has landed.

Each job takes the landing folder and a state folder; running it again with
the same state folder after more files land (or after a crash) resumes from
the streaming checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators.merges import held_rows
from steeped.plans.load import assign_daily_cashier, quarantine_lines, quarantine_orders
from steeped.session import materialize
from steeped.sources.tables import append_table, read_table
from steeped.streaming import ingest as I


def stream_hourly_revenue(
    spark: SparkSession,
    landing: str,
    state: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Orders and revenue per date and hour over every staged order file landed so far."""
    stream = I.read_landing(spark, landing, S.STAGED_ORDERS, files_per_batch)
    I.run_to_end(spark, I.hourly_revenue(stream), f"{state}/result", f"{state}/checkpoint", state_partitions)
    return I.read_result(spark, f"{state}/result", I.HOURLY_KEYS, I.HOURLY_COLUMNS).orderBy(*I.HOURLY_KEYS)


def stream_units_by_product(
    spark: SparkSession,
    landing: str,
    state: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Units and revenue per product over every staged line file landed so far."""
    stream = I.read_landing(spark, landing, S.STAGED_ORDER_ITEMS, files_per_batch)
    I.run_to_end(spark, I.units_by_product(stream), f"{state}/result", f"{state}/checkpoint", state_partitions)
    return I.read_result(spark, f"{state}/result", I.UNITS_KEYS, I.UNITS_COLUMNS).orderBy(*I.UNITS_KEYS)


def stream_order_ingest(
    spark: SparkSession,
    landing: str,
    state: str,
    history_root: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sort landed staged orders into accepted and rejected ones; returns the accepted orders.

    Per-id versions are kept in streaming state.  After the stream has caught
    up, accepted orders (complete, one version, id not yet in the history's
    ``shop_orders``) are written to ``<state>/accepted`` and all rows of rejected
    ids with their reason to ``<state>/quarantine``; both are rewritten from the state
    on every run, so a restart or a later conflicting row never leaves a
    wrong or repeated row behind.  ``append_ingested`` then adds the accepted
    orders to the history.
    """
    stream = I.read_landing(spark, landing, S.STAGED_ORDERS, files_per_batch)
    I.run_to_end(spark, I.order_variants(stream), f"{state}/versions", f"{state}/checkpoint", state_partitions)
    variants = I.read_result(spark, f"{state}/versions", I.VARIANT_KEYS, I.VARIANT_COLUMNS)
    accepted, rejected = I.split_ingested(variants, read_table(spark, history_root, "shop_orders"))
    accepted.write.mode("overwrite").parquet(f"{state}/accepted")
    landed = spark.read.schema(S.STAGED_ORDERS).option("recursiveFileLookup", "true").parquet(landing)
    I.rejected_rows(rejected, landed).write.mode("overwrite").parquet(f"{state}/quarantine")
    return spark.read.schema(S.STAGED_ORDERS).parquet(f"{state}/accepted")


def append_ingested(spark: SparkSession, state: str, history_root: str, seed: int = 42) -> int:
    """Close the ingest: append the accepted orders to ``shop_orders``, each with its date's cashier.

    Call it once the staged files have all landed.  Until then the history stays
    as it is, since a later row may still conflict with an accepted order.
    Orders already in the history are not appended again, so the step can be
    repeated after a crash.  Returns the number of orders appended.
    """
    accepted = spark.read.schema(S.STAGED_ORDERS).parquet(f"{state}/accepted")
    history = read_table(spark, history_root, "shop_orders")
    held = held_rows(history.select("order_id"), accepted, ["order_id"])
    missing = materialize(accepted.join(held, "order_id", "left_anti"), "ingested")
    n = missing.count()
    if n:
        employees = read_table(spark, history_root, "employees")
        append_table(assign_daily_cashier(missing, employees, seed), history_root, "shop_orders")
    return n


# ---------------------------------------------------------------------------
# Orders and lines together
# ---------------------------------------------------------------------------

#: The staged table of each stream and the stored table that its accepted rows join.
SALES_STREAMS = {"staged_orders": "shop_orders", "staged_order_items": "order_items"}


def stream_sales(
    spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None, state_partitions: int | None = None
) -> None:
    """Take in all staged orders and lines that have landed under ``<landing>/<table>`` since the last run.

    The two streams do not wait for each other: a line may come before its
    order, and a row that rules out an earlier one may come last.  So rows are
    only recorded here, once each, and ``close_sales_streams`` judges them.
    """
    for name in SALES_STREAMS:
        stream = I.read_landing(spark, f"{landing}/{name}", S.TABLES[name], files_per_batch)
        I.run_to_end(spark, stream, f"{state}/{name}", f"{state}/{name}-checkpoint", state_partitions)


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def _judge_sales(spark: SparkSession, state: str, history_root: str, seed: int) -> None:
    """Decide which recorded rows load, from the history as it is before any of them does."""
    landed = {name: spark.read.parquet(f"{state}/{name}").select(*S.TABLES[name].fieldNames()) for name in SALES_STREAMS}
    stored = {name: read_table(spark, history_root, name) for name in ("shop_orders", "order_items", "products", "employees")}
    orders = materialize(quarantine_orders(landed["staged_orders"], stored["shop_orders"]), "judged")
    accepted = orders.where("reason is null")
    lines = quarantine_lines(landed["staged_order_items"], accepted, stored["order_items"], stored["products"])
    lines = materialize(lines, "judged")
    assign_daily_cashier(accepted, stored["employees"], seed).write.mode("overwrite").parquet(f"{state}/accepted/shop_orders")
    lines.where("reason is null").select(*S.ORDER_ITEMS.fieldNames()).write.mode("overwrite").parquet(f"{state}/accepted/order_items")
    for name, judged in zip(SALES_STREAMS, (orders, lines)):
        judged.where("reason is not null").write.mode("overwrite").parquet(f"{state}/quarantine/{name}")


def close_sales_streams(spark: SparkSession, state: str, history_root: str, seed: int = 42) -> DataFrame:
    """Once both streams have ended, append their accepted orders and lines to the history, each once.

    The decision is stored before the first row is appended, and later runs
    follow it: a run that stopped in between is finished, and one more run
    appends nothing.  Rows that land afterwards are not considered.  Rejected rows
    are kept whole, with their copies and a reason, under ``<state>/quarantine``.
    Each date gets one cashier; without any, ``NoCashier`` is raised and nothing
    is appended.  Returns the appended orders with the number and revenue of their lines.
    """
    if not _is_written(spark, f"{state}/decided"):
        _judge_sales(spark, state, history_root, seed)
        spark.range(1).write.mode("overwrite").parquet(f"{state}/decided")
    accepted = {}
    for name in SALES_STREAMS.values():
        key = S.PRIMARY_KEYS[name][0]
        accepted[name] = spark.read.schema(S.TABLES[name]).parquet(f"{state}/accepted/{name}")
        held = held_rows(read_table(spark, history_root, name).select(key), accepted[name], [key])
        missing = materialize(accepted[name].join(held, key, "left_anti"), "missing")
        if not missing.isEmpty():
            append_table(missing, history_root, name)
    revenue = F.sum(F.col("quantity") * F.col("unit_price_at_sale")).cast(S.MONEY_SUM)
    lines = accepted["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), revenue.alias("line_revenue"))
    return accepted["shop_orders"].join(lines, "order_id", "left").select(
        *S.SHOP_ORDERS.fieldNames(),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("line_revenue", F.lit(0)).cast(S.MONEY_SUM).alias("line_revenue"),
    )
