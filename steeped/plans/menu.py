"""From a raw menu file to products and recipe rows.

A menu file is read as text (``steeped.sources.csv.read_menu_csv``), one row
per line with ``source_pos`` its place in the file.  Product ids are positions:
the rank of ``source_pos`` among all rows, from 1, computed with the
distributed dense numbering of ``steeped.operators.sequence``.  Cells are
cleaned with built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped import schema as S
from steeped.functions.text import (
    PLAIN_DECIMAL,
    WHITESPACE_CLASS,
    canonical_tea,
    null_if_empty,
    price_exact,
    price_is_money,
    price_is_plain,
    strip,
    strip_lower,
)
from steeped.operators.merges import BatchRejected, insert_missing, key_problems, upsert
from steeped.operators.sequence import assign_dense_ids

OPTIONAL_CELLS = ("fruit", "tea")


def normalize_headers(menu: DataFrame) -> DataFrame:
    """Rename ``name`` to ``product_name`` and ``price`` to ``unit_price``.

    When both spellings are present the canonical column is kept and the other
    dropped.  Other columns pass through untouched; absent ones stay absent.
    """
    out = menu
    for alias, canonical in (("name", "product_name"), ("price", "unit_price")):
        if alias in out.columns:
            out = out.drop(alias) if canonical in out.columns else out.withColumnRenamed(alias, canonical)
    return out


def canonicalize(menu: DataFrame, column: str = "tea", synonyms: dict[str, str] | None = None) -> DataFrame:
    """A cell column stripped, lower-cased and mapped through whole-value ``synonyms``.

    The default synonyms map short tea names to full ones; other values pass
    through and NULL stays NULL.
    """
    return menu.select("source_pos", canonical_tea(column, synonyms).alias(column))


def number_menu(menu: DataFrame) -> DataFrame:
    """Headers normalised, and ``product_id`` = rank of ``source_pos`` among all rows."""
    return assign_dense_ids(normalize_headers(menu), ["source_pos"], id_col="product_id")


def _cell(menu: DataFrame, column: str, clean) -> F.Column:
    if column not in menu.columns:
        return F.lit(None).cast("string").alias(column)
    return null_if_empty(clean(column)).alias(column)


def _cleaned(numbered: DataFrame, price) -> DataFrame:
    return numbered.select(
        "source_pos",
        "product_id",
        strip("product_name").alias("product_name"),
        price.alias("unit_price"),
        _cell(numbered, "fruit", strip_lower),
        _cell(numbered, "tea", canonical_tea),
    )


def _price_or_fail() -> F.Column:
    """The raw price cell, or an error naming the line when it is not a plain decimal number."""
    failure = F.raise_error(
        F.concat(F.lit("unparseable menu price at source_pos "), F.col("source_pos").cast("string"))
    )
    return F.when(price_is_plain("unit_price"), F.col("unit_price")).otherwise(failure)


def clean_numbered(numbered: DataFrame) -> DataFrame:
    """Clean an already numbered menu; any unparseable price fails the whole job."""
    checked = numbered.withColumn("unit_price", _price_or_fail())
    return _cleaned(checked, price_exact("unit_price").cast(S.MONEY))


def clean_menu(menu: DataFrame) -> DataFrame:
    """Numbered products with stripped names, parsed prices and normalised fruit and tea.

    Prices lose every ``$`` and outer whitespace and must then be a plain
    decimal number (rounded half up to cents); any other price, NULL or empty
    fails the job before a row is returned.  Repeated names stay separate.
    """
    # Prices are checked before numbering, so a bad price fails the job at once.
    checked = normalize_headers(menu).withColumn("unit_price", _price_or_fail())
    numbered = assign_dense_ids(checked, ["source_pos"], id_col="product_id")
    return clean_numbered(numbered).select(*S.PRODUCTS.fieldNames(), "fruit", "tea").orderBy("product_id")


def product_batch(numbered: DataFrame) -> DataFrame:
    """Cleaned products of the rows whose price parses; skipped rows keep their place in the numbering."""
    cleaned = _cleaned(numbered, price_exact("unit_price").try_cast(S.MONEY))
    return cleaned.where(F.col("unit_price").isNotNull())


def menu_to_recipe(numbered: DataFrame, columns=OPTIONAL_CELLS) -> DataFrame:
    """One recipe row (amount 1.0) per product and non-empty fruit or tea cell, by ingredient name."""
    present = [c for c in columns if c in numbered.columns]
    if not present:
        return numbered.sparkSession.createDataFrame([], S.RECIPE_STAGE)
    cleaners = {"fruit": strip_lower, "tea": canonical_tea}
    cells = numbered.select(
        "product_id", *[cleaners.get(c, strip_lower)(c).alias(c) for c in present]
    )
    long = cells.unpivot(["product_id"], present, "cell", "ingredient_name")
    return long.where(F.col("ingredient_name").isNotNull() & (F.col("ingredient_name") != F.lit(""))).select(
        "product_id", "ingredient_name", F.lit("1.0").cast(S.AMOUNT).alias("quantity_per_unit")
    )


def resolve_ingredients(recipe_stage: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ingredient names to inventory ids, ignoring case (no trimming).

    Unknown names drop out; a name matching several inventory rows gives one
    row per match.
    """
    inv = inventory.select(F.lower("ingredient_name").alias("_name"), "ingredient_id")
    return recipe_stage.join(inv, F.lower(recipe_stage["ingredient_name"]) == inv["_name"]).select(
        "product_id", "ingredient_id", "quantity_per_unit"
    )


def rejection_reason() -> F.Column:
    """Why a menu row is rejected: ``bad_price`` (checked first) or ``empty_name``; NULL if it is not."""
    return F.when(~price_is_money("unit_price"), F.lit("bad_price")).when(
        F.coalesce(strip("product_name"), F.lit("")) == F.lit(""), F.lit("empty_name")
    )


def quarantine_menu(numbered: DataFrame) -> DataFrame:
    """Status per menu row, rejected or accepted, with the reason of a rejection."""
    reason = rejection_reason()
    return numbered.select(
        "source_pos",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        "product_id",
    )


def accepted_rows(numbered: DataFrame) -> DataFrame:
    """The rows of a numbered menu that ``rejection_reason`` accepts; the others keep their place in the numbering."""
    return numbered.where(rejection_reason().isNull())


def rejected_rows(numbered: DataFrame) -> DataFrame:
    """The rows of a numbered menu that cannot be loaded, as written in the menu, with the ``reason`` of each."""
    rejects = numbered.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return rejects.select("source_pos", "product_id", "product_name", "unit_price", "reason")


def upsert_preview(products: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` into ``products`` would do to each product id, without writing.

    ``insert``: only in the batch; ``update``: in both with a different name or
    price; ``unchanged``: in both and equal; ``kept``: only in products.
    """
    old = products.select(
        "product_id",
        F.col("product_name").alias("old_name"),
        F.col("unit_price").alias("old_price"),
        F.lit(True).alias("_old"),
    )
    new = batch.select(
        "product_id",
        F.col("product_name").alias("new_name"),
        F.col("unit_price").alias("new_price"),
        F.lit(True).alias("_new"),
    )
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_price").eqNullSafe(F.col("new_price"))
    action = (
        F.when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.col("_old").isNull(), F.lit("insert"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return (
        old.join(new, "product_id", "full_outer")
        .select("product_id", action.alias("action"), "old_name", "new_name", "old_price", "new_price")
        .orderBy("product_id")
    )


def upsert_products(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge cleaned menu products: batch ids overwrite or insert, other products are kept.

    A product id repeated in the batch raises ``BatchRejected``.
    """
    problems = key_problems(batch, ["product_id"])
    if problems:
        raise BatchRejected(problems)
    return upsert(products, batch.select(*S.PRODUCTS.fieldNames()), ["product_id"])


def insert_missing_recipes(recipe: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored recipe rows plus resolved pairs not stored yet (smallest amount for a repeated pair)."""
    return insert_missing(recipe, resolved, ["product_id", "ingredient_id"])


# ---------------------------------------------------------------------------
# SQL statements of the same results, over a view named menu_rows
# ---------------------------------------------------------------------------


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _tea_sql(expr: str) -> str:
    low = f"lower({_strip_sql(expr)})"
    return f"CASE {low} WHEN 'milk' THEN 'milk tea' WHEN 'green' THEN 'green tea' ELSE {low} END"


_PRICE_TEXT_SQL = _strip_sql("replace(price, '$', '')")
_PRICE_SQL = (
    f"CAST(round(CAST(CASE WHEN regexp_full_match({_PRICE_TEXT_SQL}, '{PLAIN_DECIMAL}') "
    f"THEN {_PRICE_TEXT_SQL} END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))"
)
_NUMBERED_SQL = "SELECT *, CAST(row_number() OVER (ORDER BY source_pos) AS BIGINT) AS product_id FROM menu_rows"

CANONICALIZE_TEA_SQL = f"SELECT source_pos, {_tea_sql('tea')} AS tea FROM menu_rows ORDER BY 1"

NORMALIZE_MENU_HEADERS_SQL = (
    "SELECT source_pos, name AS product_name, price AS unit_price, fruit, tea FROM menu_rows ORDER BY 1"
)

CLEAN_MENU_SQL = f"""
SELECT product_id, {_strip_sql('name')} AS product_name, {_PRICE_SQL} AS unit_price,
       nullif(lower({_strip_sql('fruit')}), '') AS fruit, nullif({_tea_sql('tea')}, '') AS tea
FROM ({_NUMBERED_SQL}) ORDER BY product_id
"""

_RECIPE_STAGE_SQL = f"""
SELECT product_id, lower({_strip_sql('fruit')}) AS ingredient_name FROM ({_NUMBERED_SQL})
UNION ALL
SELECT product_id, {_tea_sql('tea')} FROM ({_NUMBERED_SQL})
"""

MENU_TO_RECIPE_SQL = f"""
SELECT product_id, ingredient_name, CAST(1.0 AS DECIMAL(10,1)) AS quantity_per_unit
FROM ({_RECIPE_STAGE_SQL}) WHERE ingredient_name IS NOT NULL AND ingredient_name <> ''
"""

RESOLVE_INGREDIENTS_SQL = f"""
SELECT r.product_id, i.ingredient_id, r.quantity_per_unit
FROM ({MENU_TO_RECIPE_SQL}) r JOIN inventory i ON lower(i.ingredient_name) = lower(r.ingredient_name)
"""

INSERT_MISSING_RECIPES_SQL = f"""
SELECT product_id, ingredient_id, quantity_per_unit FROM product_recipe
UNION ALL
SELECT b.product_id, b.ingredient_id, min(b.quantity_per_unit)
FROM ({RESOLVE_INGREDIENTS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM product_recipe r WHERE r.product_id = b.product_id AND r.ingredient_id = b.ingredient_id)
GROUP BY b.product_id, b.ingredient_id
"""

_BATCH_SQL = f"""
SELECT product_id, {_strip_sql('name')} AS product_name, {_PRICE_SQL} AS unit_price
FROM ({_NUMBERED_SQL}) WHERE {_PRICE_SQL} IS NOT NULL
"""

UPSERT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, unit_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM ({_BATCH_SQL}) b WHERE b.product_id = p.product_id)
UNION ALL
SELECT product_id, product_name, unit_price FROM ({_BATCH_SQL})
ORDER BY product_id
"""

MENU_UPSERT_PREVIEW_SQL = f"""
SELECT coalesce(p.product_id, b.product_id) AS product_id,
       CASE WHEN b.product_id IS NULL THEN 'kept' WHEN p.product_id IS NULL THEN 'insert'
            WHEN p.product_name IS NOT DISTINCT FROM b.product_name
             AND p.unit_price IS NOT DISTINCT FROM b.unit_price THEN 'unchanged'
            ELSE 'update' END AS action,
       p.product_name AS old_name, b.product_name AS new_name, p.unit_price AS old_price, b.unit_price AS new_price
FROM products p FULL OUTER JOIN ({_BATCH_SQL}) b ON b.product_id = p.product_id ORDER BY 1
"""

QUARANTINE_MENU_ROWS_SQL = f"""
SELECT source_pos,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT source_pos,
             CASE WHEN NOT coalesce(regexp_full_match({_PRICE_TEXT_SQL}, '{PLAIN_DECIMAL}'), false) THEN 'bad_price'
                  WHEN coalesce({_strip_sql('name')}, '') = '' THEN 'empty_name' END AS reason
      FROM menu_rows)
ORDER BY 1
"""
