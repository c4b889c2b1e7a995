"""Structured Streaming over staged sales files landing in a folder.

Each job reads a landing folder of Parquet files as a stream, removes exact
repeats with streaming deduplication, and keeps running aggregates in Spark's
state store.  No watermark is set: late rows (weeks before the rest) still
update their own groups, because nothing may be dropped for lateness; the
deduplication and aggregate state therefore grow with the distinct keys, which
the RocksDB state store keeps on local disk and checkpoints to shared storage.

Results are written per micro-batch with ``foreachBatch`` in update mode: the
changed groups, carrying their full new values, are written as the partition
of that batch id in a result log, with dynamic partition overwrite.  A batch
replayed after a restart overwrites its own partition with the same rows, and
the streaming checkpoint makes each landed row count exactly once, so a
restart neither loses nor repeats rows.  Writing costs the size of the batch,
not of the result; reading takes each group's row from its latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steeped import schema as S
from steeped.operators.merges import held_rows
from steeped.session import checkpoint_dir

EPOCH = "_batch"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``folder``, each file read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(changed: DataFrame, out: str, epoch: int) -> None:
    """Write the changed groups of micro-batch ``epoch`` as its own partition of the result log."""
    (
        changed.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(out)
    )


def run_to_end(
    spark: SparkSession,
    aggregated: DataFrame,
    out: str,
    checkpoint: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process everything that has landed (``availableNow``), logging changed groups under ``out``.

    ``checkpoint`` defaults to a folder next to ``out``; running again with the
    same folders resumes where the last run stopped.  The state is split into
    ``state_partitions`` parts (default: the cluster's total cores); a stream
    keeps the count it started with across restarts.
    """
    checkpoint_dir(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    parts = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # A streaming query copies the session's settings when it starts, so the
    # state partition count applies to this stream only.
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        query = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(lambda batch, epoch: write_batch(batch, out, epoch))
            .option("checkpointLocation", checkpoint or f"{out.rstrip('/')}_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def read_result(spark: SparkSession, out: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each group's row from the latest micro-batch that changed it."""
    values = [c for c in columns if c not in keys]
    log = spark.read.parquet(out)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------
# Aggregates of the staged streams
# ---------------------------------------------------------------------------


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per date and hour; identical rows once, rows without date or total skipped."""
    distinct = orders.dropDuplicates(S.STAGED_ORDERS.fieldNames())
    priced = distinct.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    return priced.groupBy(
        F.to_date("order_date").alias("order_day"), F.hour("order_date").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue"),
    )


HOURLY_KEYS = ("order_day", "hour")
HOURLY_COLUMNS = ("order_day", "hour", "orders", "revenue")


def units_by_product(lines: DataFrame) -> DataFrame:
    """Units and revenue per product; a line id counts once, lines without quantity or price skipped."""
    distinct = lines.dropDuplicates(["order_item_id"])
    priced = distinct.where(F.col("quantity").isNotNull() & F.col("unit_price_at_sale").isNotNull())
    return priced.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price_at_sale")).cast(S.MONEY_SUM).alias("revenue"),
    )


UNITS_KEYS = ("product_id",)
UNITS_COLUMNS = ("product_id", "units", "revenue")


def order_variants(orders: DataFrame) -> DataFrame:
    """Per staged order id: its smallest and largest (date, total) version and whether any has a NULL.

    Both are equal when there is one version, so the state of an id stays small
    however many versions arrive.

    An id is loadable only when it has exactly one version and that version is
    complete; a later conflicting row turns an earlier acceptance into a
    rejection, so acceptance is decided from this state, not per batch.
    """
    return orders.groupBy("order_id").agg(
        F.min(F.struct("order_date", "total_amount")).alias("first_version"),
        F.max(F.struct("order_date", "total_amount")).alias("last_version"),
        F.max(
            (F.col("order_id").isNull() | F.col("order_date").isNull() | F.col("total_amount").isNull()).cast("int")
        ).alias("has_null"),
    )


VARIANT_KEYS = ("order_id",)
VARIANT_COLUMNS = ("order_id", "first_version", "last_version", "has_null")


def split_ingested(variants: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted staged orders and rejected ids with a reason, from the per-id state."""
    loaded = held_rows(history.select("order_id"), variants, ["order_id"]).distinct().withColumn("_loaded", F.lit(True))
    flagged = variants.join(loaded, "order_id", "left")
    reason = (
        F.when(F.col("has_null") == 1, F.lit("null_field"))
        .when(~F.col("first_version").eqNullSafe(F.col("last_version")), F.lit("conflicting_id"))
        .when(F.col("_loaded"), F.lit("id_exists"))
    )
    marked = flagged.withColumn("reason", reason)
    accepted = marked.where(F.col("reason").isNull()).select(
        "order_id",
        "first_version.order_date",
        "first_version.total_amount",
    )
    return accepted, marked.where(F.col("reason").isNotNull()).select("order_id", "reason")


def rejected_rows(rejected: DataFrame, landed: DataFrame) -> DataFrame:
    """All landed rows of the rejected ids, each distinct one whole with its ``copies`` and the id's ``reason``."""
    rows = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("copies"))
    ids = rejected.withColumnRenamed("order_id", "_id")
    return rows.join(ids, rows.order_id.eqNullSafe(ids._id)).drop("_id")
