"""Declared schemas, keys, links and enums of the shop's tables.

Parquet enforces none of these, so they are plain data here and the checks in
``steeped.plans.checks`` report what the stored rows break.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(10, 1)
# Exact sums of money and ingredient amounts are reported at full width.
MONEY_SUM = T.DecimalType(38, 2)
AMOUNT_SUM = T.DecimalType(38, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEES = _struct(("employee_id", T.LongType()), ("name", T.StringType()), ("role", T.StringType()))
SHOP_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("order_date", T.TimestampNTZType()),
    ("total_amount", MONEY),
    ("employee_id", T.LongType()),
)
PRODUCTS = _struct(("product_id", T.LongType()), ("product_name", T.StringType()), ("unit_price", MONEY))
INVENTORY = _struct(
    ("ingredient_id", T.LongType()), ("ingredient_name", T.StringType()), ("on_hand_quantity", AMOUNT)
)
PRODUCT_RECIPE = _struct(
    ("product_id", T.LongType()), ("ingredient_id", T.LongType()), ("quantity_per_unit", AMOUNT)
)
ORDER_ITEMS = _struct(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price_at_sale", MONEY),
)
MODIFICATIONS = _struct(
    ("modification_id", T.LongType()),
    ("order_item_id", T.LongType()),
    ("ingredient_id", T.LongType()),
    ("modification_type", T.StringType()),
    ("quantity_change", AMOUNT),
    ("price_change", MONEY),
)

# Staging tables: a batch waiting to be loaded, without cashiers.
STAGED_ORDERS = _struct(
    ("order_id", T.LongType()), ("order_date", T.TimestampNTZType()), ("total_amount", MONEY)
)
STAGED_ORDER_ITEMS = ORDER_ITEMS
PRODUCTS_STAGE = PRODUCTS
RECIPE_STAGE = _struct(
    ("product_id", T.LongType()), ("ingredient_name", T.StringType()), ("quantity_per_unit", AMOUNT)
)
# A raw menu file as read: every cell is text; source_pos is the line's place in the file.
MENU_ROWS = _struct(
    ("source_pos", T.LongType()),
    ("name", T.StringType()),
    ("price", T.StringType()),
    ("fruit", T.StringType()),
    ("tea", T.StringType()),
)

# Purchase terms, clocked working times and crawled menu pages of other shops.
INGREDIENT_SUPPLY = _struct(
    ("ingredient_id", T.LongType()), ("unit_cost", MONEY), ("lead_time_days", T.IntegerType())
)
SHIFTS = _struct(
    ("shift_id", T.LongType()),
    ("employee_id", T.LongType()),
    ("starts_at", T.TimestampNTZType()),
    ("ends_at", T.TimestampNTZType()),
)
PAGE_CAPTURES = _struct(
    ("capture_id", T.LongType()), ("url", T.StringType()), ("fetched_at", T.TimestampNTZType()), ("html", T.StringType())
)

# The seven model tables, in dependency order (parents first).
MODEL_TABLES: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "product_recipe": PRODUCT_RECIPE,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "modifications": MODIFICATIONS,
}

TABLES: dict[str, T.StructType] = {
    **MODEL_TABLES,
    "staged_orders": STAGED_ORDERS,
    "staged_order_items": STAGED_ORDER_ITEMS,
    "menu_rows": MENU_ROWS,
    "ingredient_supply": INGREDIENT_SUPPLY,
    "shifts": SHIFTS,
    "archived_pages": PAGE_CAPTURES,
    "recrawled_pages": PAGE_CAPTURES,
}

# Files of a staged load and their columns.
STAGE_FILES: dict[str, T.StructType] = {
    "products_stage": PRODUCTS_STAGE,
    "product_recipe_stage": RECIPE_STAGE,
    "orders_stage": STAGED_ORDERS,
    "order_items_stage": STAGED_ORDER_ITEMS,
}

DIMENSION_TABLES = ("employees", "products", "inventory", "product_recipe")

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("employee_id",),
    "shop_orders": ("order_id",),
    "products": ("product_id",),
    "inventory": ("ingredient_id",),
    "product_recipe": ("product_id", "ingredient_id"),
    "order_items": ("order_item_id",),
    "modifications": ("modification_id",),
}

# Columns that may hold NULL; every other model column is required.
NULLABLE: dict[str, tuple[str, ...]] = {"modifications": ("quantity_change", "price_change")}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "employee_id", "employees", "employee_id"),
    ("product_recipe", "product_id", "products", "product_id"),
    ("product_recipe", "ingredient_id", "inventory", "ingredient_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("modifications", "order_item_id", "order_items", "order_item_id"),
    ("modifications", "ingredient_id", "inventory", "ingredient_id"),
)

# Enumerated columns and their allowed values, matched exactly (case and spaces count).
EMPLOYEE_ROLES = ("Cashier", "Manager")
MODIFICATION_TYPES = ("ADD", "REMOVE", "LESS", "EXTRA")
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("employees", "role"): EMPLOYEE_ROLES,
    ("modifications", "modification_type"): MODIFICATION_TYPES,
}


def required_columns(table: str) -> list[str]:
    """Columns of a model table that must never be NULL."""
    optional = set(NULLABLE.get(table, ()))
    return [f.name for f in MODEL_TABLES[table].fields if f.name not in optional]
