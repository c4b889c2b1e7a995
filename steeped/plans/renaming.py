"""Match a new menu file to the stored products by name, so that its order does not matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.functions.text import strip_lower
from steeped.operators.sequence import assign_dense_ids, running_total
from steeped.plans.menu import _NUMBERED_SQL, _PRICE_SQL, QUARANTINE_MENU_ROWS_SQL, _strip_sql
from steeped.session import materialize


def _places(rows: DataFrame, order: str) -> DataFrame:
    """``_place`` of each row among those of its ``_name``, from 1; a name with very many rows is spread over tasks."""
    return running_total(rows.withColumn("_one", F.lit(1)), ["_name"], [order], "_one", "_place", True, out_type="bigint").drop("_one")


def match_menu(products: DataFrame, menu: DataFrame) -> DataFrame:
    """Products after the update by ``menu`` (``source_pos``, ``product_name``, ``unit_price``), with their ``status``.

    The menu rows of a name take the stored products of that name in turn, in
    file and id order; names ignore outer white space and letter case.  Menu
    rows left over are ``new`` and numbered after the largest stored id.
    Stored products left over, or without a name, are ``off_menu`` and stay as
    they are; the others are ``changed`` or the ``same``.
    """
    named = products.withColumn("_name", strip_lower("product_name"))
    stored = _places(named.where(F.col("_name").isNotNull()), "product_id").select(
        "_name", "_place", "product_id", F.col("product_name").alias("_old_name"), F.col("unit_price").alias("_old_price")
    )
    listed = _places(menu.select("source_pos", "product_name", "unit_price", strip_lower("product_name").alias("_name")), "source_pos")
    pairs = materialize(stored.join(listed, ["_name", "_place"], "full_outer"), "menu-matches")
    same = F.col("product_name").eqNullSafe(F.col("_old_name")) & F.col("unit_price").eqNullSafe(F.col("_old_price"))
    on_menu = F.col("source_pos").isNotNull()
    columns = [*S.PRODUCTS.fieldNames(), "source_pos"]
    matched = pairs.where(F.col("product_id").isNotNull()).select(
        "product_id",
        F.when(on_menu, F.col("product_name")).otherwise(F.col("_old_name")).alias("product_name"),
        F.when(on_menu, F.col("unit_price")).otherwise(F.col("_old_price")).alias("unit_price"),
        "source_pos",
        F.when(~on_menu, "off_menu").when(same, "same").otherwise("changed").alias("status"),
    )
    largest = products.agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0]
    left_over = pairs.where(F.col("product_id").isNull()).drop("product_id")
    new = assign_dense_ids(left_over, ["source_pos"], offset=largest, id_col="product_id")
    unnamed = named.where(F.col("_name").isNull()).withColumn("source_pos", F.lit(None).cast("bigint"))
    return (
        matched.unionByName(new.select(*columns, F.lit("new").alias("status")))
        .unionByName(unnamed.select(*columns, F.lit("off_menu").alias("status")))
    )


UPDATED_MENU_SQL = f"""
WITH m AS (SELECT source_pos, {_strip_sql('name')} AS product_name, {_PRICE_SQL} AS unit_price
           FROM ({_NUMBERED_SQL}) JOIN ({QUARANTINE_MENU_ROWS_SQL}) q USING (source_pos) WHERE q.status = 'accepted'),
a AS (SELECT *, lower(product_name) AS k, row_number() OVER (PARTITION BY lower(product_name) ORDER BY source_pos) AS i FROM m),
b AS (SELECT *, lower({_strip_sql('product_name')}) AS k,
             row_number() OVER (PARTITION BY lower({_strip_sql('product_name')}) ORDER BY product_id) AS i FROM products)
SELECT b.product_id, CASE WHEN a.k IS NULL THEN b.product_name ELSE a.product_name END AS product_name,
       CASE WHEN a.k IS NULL THEN b.unit_price ELSE a.unit_price END AS unit_price, a.source_pos,
       CASE WHEN a.k IS NULL THEN 'off_menu' WHEN a.product_name = b.product_name AND a.unit_price = b.unit_price THEN 'same'
            ELSE 'changed' END AS status
FROM b LEFT JOIN a USING (k, i)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY source_pos), product_name, unit_price,
       source_pos, 'new' FROM a ANTI JOIN b USING (k, i)
ORDER BY 1
"""
