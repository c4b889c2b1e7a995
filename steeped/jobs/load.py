"""Load jobs: base data, staged sales batches, quarantine, reset, seeding and resuming.

A *warehouse* is a folder of model tables (``<name>.parquet``).  Loads check
the whole batch with aggregate jobs first and write only when it is valid:
dimensions, then order headers, then order lines.  Parquet writes to several
tables are not one transaction, so a crash between writes can leave a partial
load; ``resume_sales_load`` finishes such a load without repeating rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.operators.merges import BatchRejected, held_rows, insert_missing, key_problems, upsert
from steeped.operators.rollups import key_high_water_marks
from steeped.plans import generate as G
from steeped.plans import load as L
from steeped.plans import menu as M
from steeped.session import materialize, work_path
from steeped.sources.csv import read_csv_text, read_stage_csv, write_stage_csv
from steeped.sources.tables import (
    table_is_empty,
    append_table,
    create_tables,
    read_table,
    read_tables,
    replace_table,
    drop_tables,
    write_table,
)

log = logging.getLogger(__name__)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Base data
# ---------------------------------------------------------------------------


def load_dimensions(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Write the four dimension tables to ``warehouse`` if none breaks a rule, else none of them.

    Returns (table_name, violations, rows_written).
    """
    checked = {r["table_name"]: (r["violations"], r["_rows"]) for r in L.dimension_violations(tables).collect()}
    valid = all(v == 0 for v, _ in checked.values())
    if valid:
        for name in S.DIMENSION_TABLES:
            write_table(tables[name], warehouse, name)
    rows = [(n, int(checked[n][0]), int(checked[n][1]) if valid else 0) for n in S.DIMENSION_TABLES]
    return _report(spark, rows, "table_name string, violations bigint, rows_written bigint")


def load_base_data(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Check the dimension tables under ``root`` and load them all, or none, into ``warehouse``."""
    warehouse = warehouse or work_path(spark, "warehouse")
    return load_dimensions(spark, read_tables(spark, root, S.DIMENSION_TABLES), warehouse)


def _row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    parts = [
        read_table(spark, warehouse, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in S.MODEL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_database(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Drop and re-create the seven model tables empty, then load the base data under ``root``.

    A base load that fails its checks is logged and leaves the tables empty;
    the job still ends normally.  Returns the row count of each model table.
    """
    warehouse = warehouse or work_path(spark, "warehouse")
    drop_tables(spark, warehouse, [n for n in S.MODEL_TABLES])
    create_tables(spark, warehouse)
    report = load_base_data(spark, root, warehouse)
    failed = report.where(F.col("violations") > 0).collect()
    if failed:
        log.warning("base data rejected, nothing inserted: %s", [(r.table_name, r.violations) for r in failed])
    return _row_counts(spark, warehouse)


# ---------------------------------------------------------------------------
# Staged sales batches
# ---------------------------------------------------------------------------


def _quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    return L.quarantine_orders(read_table(spark, root, "staged_orders"), read_table(spark, root, "shop_orders"))


def quarantine_staged_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the staged orders into loadable rows (written once each) and rejects with a reason."""
    out = out or work_path(spark, "orders-quarantine")
    _quarantine_orders(spark, root).write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    status.where(F.col("reason").isNull()).select(*S.STAGED_ORDERS.fieldNames()).write.mode("overwrite").parquet(
        f"{out}/accepted"
    )
    status.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return status


def quarantine_staged_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the staged lines into loadable rows (written once each) and rejects with a reason."""
    out = out or work_path(spark, "lines-quarantine")
    accepted_orders = _quarantine_orders(spark, root).where(F.col("reason").isNull())
    status = L.quarantine_lines(
        read_table(spark, root, "staged_order_items"),
        accepted_orders,
        read_table(spark, root, "order_items"),
        read_table(spark, root, "products"),
    )
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    status.where(F.col("reason").isNull()).select(*S.ORDER_ITEMS.fieldNames()).write.mode("overwrite").parquet(
        f"{out}/accepted"
    )
    status.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return status


def loadable_batch(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The staged orders and lines that would load, each once."""
    orders = _quarantine_orders(spark, root).where(F.col("reason").isNull()).select(*S.STAGED_ORDERS.fieldNames())
    stored = (read_table(spark, root, name) for name in ("order_items", "products"))
    lines = L.quarantine_lines(read_table(spark, root, "staged_order_items"), orders, *stored)
    return orders, lines.where(F.col("reason").isNull()).select(*S.ORDER_ITEMS.fieldNames())


LOAD_TARGETS = ("products", "product_recipe", "shop_orders", "order_items")


def load_sales_batch(
    spark: SparkSession,
    warehouse: str,
    menu: DataFrame,
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    seed: int = 42,
) -> DataFrame:
    """Load a staged batch into ``warehouse``, or reject all of it.

    The menu is cleaned and numbered; its products are upserted and its
    recipe pairs added where missing; each order date gets one random
    cashier; orders are appended before lines.  The batch is rejected, and no
    table changes, if a menu price does not parse, a staged row has a NULL, a
    staged id repeats or already exists, a line's order is not in the batch or
    its product does not exist after the upsert, or no employee is a Cashier.
    Returns (table_name, batch_accepted, rows_added) and records the new id
    high-water marks next to the tables.
    """
    numbered = M.number_menu(menu)
    if numbered.where(~M.price_is_money("unit_price")).limit(1).count():
        return _report(spark, [(n, False, 0) for n in LOAD_TARGETS], BATCH_REPORT)
    products = M.clean_numbered(numbered).select(*S.PRODUCTS.fieldNames())
    try:
        added = _load_batch(
            spark, warehouse, products, M.menu_to_recipe(numbered), staged_orders, staged_lines, seed
        )
    except BatchRejected as rejected:
        log.warning("sales batch rejected: %s", rejected)
        return _report(spark, [(n, False, 0) for n in LOAD_TARGETS], BATCH_REPORT)
    return _report(spark, [(n, True, added[n]) for n in LOAD_TARGETS], BATCH_REPORT)


BATCH_REPORT = "table_name string, batch_accepted boolean, rows_added bigint"


def _load_batch(
    spark: SparkSession,
    warehouse: str,
    products: DataFrame,
    recipe: DataFrame,
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    seed: int,
) -> dict[str, int]:
    """Load cleaned products, their recipe by ingredient name, orders and lines, and count the new rows of each table.

    A batch with any problem raises ``BatchRejected`` before the first write.
    """
    current = read_tables(spark, warehouse, S.MODEL_TABLES)
    products_after = upsert(current["products"], products, ["product_id"])
    resolved = M.resolve_ingredients(recipe, current["inventory"])
    recipes_after = insert_missing(current["product_recipe"], resolved, ["product_id", "ingredient_id"])
    problems = L.batch_problems(
        staged_orders, staged_lines, current["shop_orders"], current["order_items"], products_after, current["employees"]
    ).collect()
    if problems:
        raise BatchRejected({r.problem: r.rows for r in problems})
    added = {
        "products": products.join(current["products"].select("product_id"), "product_id", "left_anti").count(),
        "product_recipe": recipes_after.count() - current["product_recipe"].count(),
        "shop_orders": staged_orders.count(),
        "order_items": staged_lines.count(),
    }
    replace_table(products_after, warehouse, "products")
    replace_table(recipes_after, warehouse, "product_recipe")
    append_table(L.assign_daily_cashier(staged_orders, current["employees"], seed), warehouse, "shop_orders")
    append_table(staged_lines, warehouse, "order_items")
    record_high_water_marks(spark, warehouse)
    return added


def load_staged_batch(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Load the menu and the staged sales under ``root`` into the model tables beside them (``load_sales_batch``)."""
    staged = read_tables(spark, root, ("menu_rows", "staged_orders", "staged_order_items"))
    return load_sales_batch(spark, root, *staged.values(), seed=seed)


def resume_staged_batch(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Finish a ``load_staged_batch`` that stopped partway (``resume_sales_load``)."""
    staged = read_tables(spark, root, ("menu_rows", "staged_orders", "staged_order_items"))
    return resume_sales_load(spark, root, staged["staged_orders"], staged["staged_order_items"], seed, staged["menu_rows"])


#: What the rows of each loaded table add up to.
TABLE_VALUES = {
    "products": "unit_price",
    "product_recipe": "quantity_per_unit",
    "shop_orders": "total_amount",
    "order_items": "quantity * unit_price_at_sale",
}


def load_stage_files(spark: SparkSession, root: str, stage: str | None = None, seed: int = 42) -> DataFrame:
    """Load the four CSV files that ``seed_sales_stage`` writes into the model tables under ``root``.

    ``stage`` is the folder of the files, by default ``sales_stage`` under
    ``root``.  A value that does not parse, a product without an id or with a
    shared one, and every problem of ``load_sales_batch`` fail the job before
    any write.  Returns, to compare with the files, (table_name, rows_staged,
    rows_added, row_count, value_total); the last two describe the table afterwards.
    """
    stage = stage or f"{root.rstrip('/')}/sales_stage"
    files = [read_stage_csv(spark, f"{stage}/{name}", name) for name in S.STAGE_FILES]
    if problems := key_problems(files[0], ["product_id"]):
        raise BatchRejected(problems)
    added = _load_batch(spark, root, *files, seed)
    report = None
    for name, staged in zip(LOAD_TARGETS, files):
        total = F.coalesce(F.sum(F.expr(TABLE_VALUES[name])), F.lit(0)).cast(S.MONEY_SUM).alias("value_total")
        row = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"), total).select(
            F.lit(name).alias("table_name"),
            F.lit(staged.count()).cast("bigint").alias("rows_staged"),
            F.lit(added[name]).cast("bigint").alias("rows_added"),
            "row_count",
            "value_total",
        )
        report = row if report is None else report.unionByName(row)
    return report


def record_high_water_marks(spark: SparkSession, warehouse: str) -> None:
    """Store the highest product, order and line id, for numbering the next batch."""
    t = read_tables(spark, warehouse, ("products", "shop_orders", "order_items"))
    marks = materialize(key_high_water_marks(t["products"], t["shop_orders"], t["order_items"]))
    marks.write.mode("overwrite").parquet(f"{warehouse.rstrip('/')}/key_high_water_marks.parquet")


def resume_sales_load(
    spark: SparkSession,
    warehouse: str,
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    seed: int = 42,
    menu: DataFrame | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Finish a sales load that stopped partway, adding only what is missing.

    With ``menu``, its products are upserted and its recipe pairs inserted
    again first; both steps are idempotent, so whatever part of them was
    already done is not repeated.  ``numbered`` says that the menu holds its
    product ids already, as when rejected rows were left out after numbering.
    The batch must be the whole one and keep the
    rules of ``load_sales_batch``, but that staged rows may be stored already
    with the same values (orders: id, date and total).  Otherwise
    ``BatchRejected`` is raised and no table changes.  Missing orders get the
    same seeded cashier draw as the first attempt, so each date keeps one cashier.
    Returns (table_name, rows_already_loaded, rows_added).
    """
    current = read_tables(spark, warehouse, S.MODEL_TABLES)
    after, dimension_rows = {}, []
    if menu is not None:
        after, dimension_rows = _menu_changes(current, menu if numbered else M.number_menu(menu))
    problems = L.batch_problems(
        staged_orders,
        staged_lines,
        current["shop_orders"],
        current["order_items"],
        after.get("products", current["products"]),
        current["employees"],
        resumed=True,
    ).collect()
    if problems:
        raise BatchRejected({r.problem: r.rows for r in problems})
    missing, rows = {}, []
    for name, staged, key in (("shop_orders", staged_orders, "order_id"), ("order_items", staged_lines, "order_item_id")):
        held = held_rows(current[name].select(key), staged, [key])
        missing[name] = materialize(staged.join(held, key, "left_anti"), "missing")
        n = missing[name].count()
        rows.append((name, staged.count() - n, n))
    for name, table in after.items():
        replace_table(table, warehouse, name)
    append_table(L.assign_daily_cashier(missing["shop_orders"], current["employees"], seed), warehouse, "shop_orders")
    append_table(missing["order_items"], warehouse, "order_items")
    record_high_water_marks(spark, warehouse)
    return _report(spark, dimension_rows + rows, "table_name string, rows_already_loaded bigint, rows_added bigint")


def _menu_changes(current: dict[str, DataFrame], numbered: DataFrame) -> tuple[dict[str, DataFrame], list[tuple]]:
    """The tables that a numbered menu's products and recipe pairs change, as they will be, without writing them.

    Also reports, per table, the batch rows already stored as they are and the
    rows still to write (changed or new products, new recipe pairs).
    """
    if numbered.where(~M.price_is_money("unit_price")).limit(1).count():
        raise BatchRejected({"menu_bad_price": 1})
    batch = materialize(M.clean_numbered(numbered).select(*S.PRODUCTS.fieldNames()), "menu-batch")
    stored = current["products"]
    changed = batch.exceptAll(stored.select(*batch.columns)).count()
    resolved = M.resolve_ingredients(M.menu_to_recipe(numbered), current["inventory"])
    pairs = resolved.select("product_id", "ingredient_id").distinct().count()
    recipes_after = insert_missing(current["product_recipe"], resolved, ["product_id", "ingredient_id"])
    new_pairs = recipes_after.count() - current["product_recipe"].count()
    after = {}
    if changed:
        after["products"] = upsert(stored, batch, ["product_id"])
    if new_pairs:
        after["product_recipe"] = recipes_after
    return after, [("products", batch.count() - changed, changed), ("product_recipe", pairs - new_pairs, new_pairs)]


# ---------------------------------------------------------------------------
# Seeding
# ---------------------------------------------------------------------------

def seed_sales_stage(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Clean the menu under ``root``, generate a sales year from it and write four staging CSVs.

    Menu rows without a usable price or name are not staged or sold; they keep
    their place in the numbering and are written to ``menu_quarantine`` beside
    the files, with the reason.  Returns (file_name, rows) as read back from the written files.
    """
    out = out or work_path(spark, "sales-stage")
    menu = M.number_menu(read_table(spark, root, "menu_rows"))
    M.rejected_rows(menu).write.mode("overwrite").parquet(f"{out}/menu_quarantine")
    numbered = M.accepted_rows(menu)
    products = materialize(M.clean_numbered(numbered).select(*S.PRODUCTS.fieldNames()))
    recipe = M.menu_to_recipe(numbered)
    orders, items = G.generate_sales(products, seed=seed)
    stages = {
        "products_stage": products,
        "product_recipe_stage": recipe,
        "orders_stage": orders,
        "order_items_stage": items,
    }
    parts = []
    for name in S.STAGE_FILES:
        write_stage_csv(stages[name], f"{out}/{name}")
        text = read_csv_text(spark, f"{out}/{name}", stages[name].columns)
        parts.append(text.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file_name"), "rows"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def seed_database(spark: SparkSession, root: str, warehouse: str | None = None, seed: int = 42) -> DataFrame:
    """Create the tables, load base data, clean the menu, generate a sales year and load it.

    Base data and the menu come from ``root``; menu rows without a usable
    price or name are left out and keep their place in the numbering.  After a rejected base load,
    which leaves no cashier, the run stops; both outcomes are logged.
    Returns the row count of each model table after the run.
    """
    warehouse = warehouse or work_path(spark, "warehouse")
    reset_database(spark, root, warehouse)
    if table_is_empty(spark, warehouse, "employees"):
        log.warning("the base load was rejected; no sales are generated")
        return _row_counts(spark, warehouse)
    numbered = M.accepted_rows(M.number_menu(read_table(spark, root, "menu_rows")))
    products = M.clean_numbered(numbered).select(*S.PRODUCTS.fieldNames())
    orders, items = G.generate_sales(products, seed=seed)
    orders = materialize(orders)
    items = materialize(items)
    try:
        log.info("sales load: %s", _load_batch(spark, warehouse, products, M.menu_to_recipe(numbered), orders, items, seed))
    except BatchRejected as rejected:
        log.warning("sales batch rejected: %s", rejected)
    return _row_counts(spark, warehouse)
