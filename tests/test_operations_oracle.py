"""Building-block operator jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from steeped.jobs import operations as J
from steeped.operators import rollups
from steeped.plans import load as L
from tests.oracle import assert_same

CASES = [
    (J.pick_one_per_group, J.PICK_ONE_PER_GROUP_SQL, True),
    (J.take_until_target, J.TAKE_UNTIL_TARGET_SQL, False),
    (J.assign_dense_ids, J.ASSIGN_DENSE_IDS_SQL, False),
    (J.assign_daily_cashier, L.ASSIGN_DAILY_CASHIER_SQL, False),
    (J.order_totals, rollups.ORDER_TOTALS_SQL, False),
    (J.key_high_water_marks, rollups.KEY_HIGH_WATER_MARKS_SQL, False),
    (J.dedupe_order_items, J.DEDUPE_ORDER_ITEMS_SQL, False),
    (J.cascade_delete_orders, J.CASCADE_DELETE_ORDERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_operation_matches_sql(spark, job, sql, ordered, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, root), root, sql, ordered)
