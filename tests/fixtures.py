"""A hand-sized shop, invented for the tests, whose report results are worked out by hand.

It holds a manager with a sale, a cashier without one, two products sharing a
name, an unsold product, negative stock, a sale below list price, a Sunday, a
December date in ISO week 1, and week 39 in two years.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from steeped import schema as S

D = Decimal


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


ROWS = {
    "employees": [(1, "E1", "Cashier"), (2, "E2", "Cashier"), (3, "E3", "Manager"), (4, "E4", "Cashier")],
    "products": [
        (1, "plum milk tea", D("5.00")),
        (2, "fig green tea", D("4.00")),
        (3, "plum milk tea", D("6.00")),
        (4, "water", D("1.00")),
    ],
    "inventory": [(1, "plum", D("0.0")), (2, "Fig", D("3.5")), (3, "cup", D("-1.0")), (4, "lid", D("0.0"))],
    "product_recipe": [
        (1, 1, D("1.0")),
        (1, 3, D("1.0")),
        (2, 2, D("0.5")),
        (2, 3, D("1.0")),
        (3, 1, D("2.0")),
    ],
    "shop_orders": [
        (1, ts("2024-09-26 07:00:00"), D("14.00"), 1),
        (2, ts("2024-09-26 20:59:00"), D("5.00"), 1),
        (3, ts("2024-12-29 10:15:00"), D("12.00"), 2),
        (4, ts("2024-12-30 10:45:00"), D("10.50"), 3),
        (5, ts("2025-09-26 07:30:00"), D("8.00"), 2),
    ],
    "order_items": [
        (1, 1, 1, 2, D("5.00")),
        (2, 1, 2, 1, D("4.00")),
        (3, 2, 1, 1, D("5.00")),
        (4, 3, 3, 2, D("6.00")),
        (5, 4, 2, 3, D("3.50")),
        (6, 5, 2, 2, D("4.00")),
    ],
    "modifications": [(1, 1, 1, "EXTRA", D("0.5"), D("0.50")), (2, 4, 1, "REMOVE", None, None)],
}


def frames(spark, rows=None) -> dict:
    rows = rows or ROWS
    return {name: spark.createDataFrame(data, S.TABLES[name]) for name, data in rows.items()}


def write_root(spark, root: str, rows=None) -> str:
    """Write the tables as ``<root>/<name>.parquet`` folders and return ``root``."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
