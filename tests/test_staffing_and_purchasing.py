"""Staffing, purchasing and batch reports: equal to their SQL, and hand-worked edge cases."""

from __future__ import annotations

import base64
import hashlib
import os
from datetime import datetime
from decimal import Decimal as D

import pytest

from steeped import schema as S
from steeped.jobs import reports as J
from steeped.plans import batches, crawl, purchasing, staffing
from tests.conftest import data_dir
from tests.fixtures import ts
from tests.oracle import assert_same

CASES = [
    (J.off_shift_orders, staffing.OFF_SHIFT_ORDERS_SQL),
    (J.staffing_gap_by_hour, staffing.STAFFING_GAP_BY_HOUR_SQL),
    (J.product_margin_by_month, purchasing.PRODUCT_MARGIN_BY_MONTH_SQL),
    (J.restock_plan, purchasing.RESTOCK_PLAN_SQL),
    (J.late_batch_impact, batches.LATE_BATCH_IMPACT_SQL),
    (J.batch_stockouts, batches.BATCH_STOCKOUTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_dir(), folder)
    assert assert_same(job(spark, root), root, sql) > 0


SHIFTS = [
    (1, 1, ts("2025-01-01 08:00:00"), ts("2025-01-01 12:00:00")),
    (2, 1, ts("2025-01-01 11:00:00"), ts("2025-01-01 13:30:00")),  # clocked in twice
    (3, 2, ts("2025-01-01 22:00:00"), ts("2025-01-02 02:00:00")),  # past midnight
    (4, 3, ts("2025-01-01 09:00:00"), None),
    (5, 3, ts("2025-01-01 09:00:00"), ts("2025-01-03 09:00:00")),  # not clocked out for days
    (6, 3, ts("2025-01-01 09:00:00"), ts("2025-01-01 08:00:00")),
]


def _orders(spark, *rows):
    return spark.createDataFrame([(i, ts(at), D("1.00"), who) for i, (at, who) in enumerate(rows)], S.SHOP_ORDERS)


def test_shifts_cover_from_their_start_up_to_their_end(spark):
    orders = _orders(
        spark,
        ("2025-01-01 08:00:00", 1),  # covered from the first moment
        ("2025-01-01 13:30:00", 1),  # the end no longer counts
        ("2025-01-01 12:00:00", 2),  # one other, clocked in twice
        ("2025-01-02 01:59:59.999999", 3),  # after midnight
        ("2025-01-02 01:59:59.999999", 2),
        ("2025-01-01 10:00:00", None),
    )
    found = staffing.off_shift_orders(orders, spark.createDataFrame(SHIFTS, S.SHIFTS)).collect()
    assert {r.order_id: r.others_on_shift for r in found} == {1: 0, 2: 1, 3: 1}
    nobody = staffing.off_shift_orders(orders, spark.createDataFrame([], S.SHIFTS)).collect()
    assert {r.order_id: r.others_on_shift for r in nobody} == dict.fromkeys(range(5), 0)


def test_hours_are_cut_at_their_borders(spark):
    employees = spark.createDataFrame([(1, "a", "Cashier"), (2, "b", "Cashier"), (3, "c", "Manager")], S.EMPLOYEES)
    shifts = spark.createDataFrame(SHIFTS, S.SHIFTS)
    orders = _orders(spark, *[("2025-01-01 13:10:00", 1)] * 3, ("2025-01-01 05:00:00", 1))
    found = {r.hour: r for r in staffing.staffing_gap_by_hour(orders, shifts, employees).collect()}
    assert {h: r.cashier_hours for h, r in found.items()} == {5: 0, 8: 1, 9: 1, 10: 1, 11: 1, 12: 1, 13: 0.5, 22: 1, 23: 1, 0: 1, 1: 1}
    assert (found[13].needed_hours, found[13].missing_hours) == (9.5 * 3 / 4, 7)
    assert (found[5].missing_hours, found[8].missing_hours) == (3, 0)
    idle = staffing.staffing_gap_by_hour(orders.where("order_id < 0"), shifts, employees).collect()
    assert len(idle) == 10 and all(r.needed_hours is None and r.missing_hours is None for r in idle)


def test_costs_are_never_partial(spark):
    recipe = spark.createDataFrame([(1, 1, D("0.5")), (1, 2, D("1.0")), (2, 2, D("1.0")), (2, 3, D("1.0"))], S.PRODUCT_RECIPE)
    supply = spark.createDataFrame([(1, D("0.33"), 2), (2, D("1.00"), None), (3, None, 1)], S.INGREDIENT_SUPPLY)
    assert {r.product_id: r.unit_cost for r in purchasing.recipe_costs(recipe, supply).collect()} == {1: D("1.165"), 2: None}


def test_recrawled_pages_are_compared_byte_by_byte(spark):
    day = lambda n: datetime(2025, 1, n)
    old = [(1, "same", day(1), "x"), (2, "case", day(1), "x"), (3, "twice", day(1), "x"), (4, "twice", day(2), "y"), (5, "empty", day(1), "")]
    new = [
        (1, "same", day(9), "x"),
        (2, "case", day(9), "X"),
        (3, "twice", day(9), "y"),
        (4, "twice", day(9), "é\n"),  # the larger id wins
        (5, "twice", day(10), None),
        (6, "empty", day(9), ""),
        (7, "new", day(9), ""),
    ]
    found = crawl.recrawl_delta(*(spark.createDataFrame(rows, S.PAGE_CAPTURES) for rows in (old, new))).collect()
    digest = lambda text: "sha1:" + base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert sorted(map(tuple, found)) == [
        ("case", 2, digest("x"), digest("X")),
        ("new", 7, None, digest("")),
        ("twice", 4, digest("y"), digest("é\n")),
    ]
