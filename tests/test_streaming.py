"""Streaming jobs give the same result however rows are split into files, batches and runs."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal as D

import pytest

from steeped import schema as S
from steeped.jobs import streaming as J
from steeped.plans.load import NoCashier
from steeped.sources.tables import append_table, read_table
from tests.fixtures import ROWS, write_root

# Invented staged orders: repeats, a late row, NULLs and a conflicting id.
STAGED = [
    (100, datetime(2025, 10, 1, 9, 5), D("5.00")),
    (100, datetime(2025, 10, 1, 9, 5), D("5.00")),
    (101, datetime(2025, 10, 1, 9, 40), D("7.25")),
    (102, datetime(2025, 8, 20, 14, 0), D("3.00")),
    (103, None, D("2.00")),
    (104, datetime(2025, 10, 2, 11, 0), None),
    (105, datetime(2025, 10, 2, 11, 0), D("1.00")),
    (105, datetime(2025, 10, 2, 11, 0), D("1.50")),
    (1, datetime(2025, 10, 3, 8, 0), D("4.00")),
]


def land(spark, folder, rows, pieces, first=0):
    for i in range(pieces):
        part = [r for j, r in enumerate(rows) if j % pieces == i]
        piece = spark.createDataFrame(part, S.STAGED_ORDERS).coalesce(1)
        piece.write.mode("overwrite").parquet(f"{folder}/piece={first + i}")


def test_hourly_revenue_is_independent_of_batching_and_restarts(spark, scratch):
    results = []
    for pieces, per_batch in ((1, None), (3, 1), (5, 2)):
        base = os.path.join(scratch, f"h{pieces}")
        land(spark, f"{base}/landing", STAGED[: len(STAGED) // 2], pieces)
        J.stream_hourly_revenue(spark, f"{base}/landing", f"{base}/state", per_batch)
        land(spark, f"{base}/landing", STAGED[len(STAGED) // 2 :], pieces, first=pieces)
        results.append(sorted(tuple(r) for r in J.stream_hourly_revenue(spark, f"{base}/landing", f"{base}/state", per_batch).collect()))
    assert results[0] == results[1] == results[2]
    by_hour = {(str(d), h): (n, r) for d, h, n, r in results[0]}
    assert by_hour[("2025-10-01", 9)] == (2, D("12.25"))
    assert by_hour[("2025-08-20", 14)] == (1, D("3.00"))
    assert by_hour[("2025-10-02", 11)] == (2, D("2.50"))


def test_order_ingest_rejects_late_conflicts(spark, scratch):
    history = write_root(spark, os.path.join(scratch, "history"))
    base = os.path.join(scratch, "ingest")
    land(spark, f"{base}/landing", STAGED, 3)
    accepted = J.stream_order_ingest(spark, f"{base}/landing", f"{base}/state", history, files_per_batch=1)
    assert sorted(r.order_id for r in accepted.collect()) == [100, 101, 102]
    reasons = {r.order_id: r.reason for r in spark.read.parquet(f"{base}/state/quarantine").collect()}
    assert reasons == {103: "null_field", 104: "null_field", 105: "conflicting_id", 1: "id_exists"}


def test_closing_the_ingest_appends_surviving_orders_once(spark, scratch):
    history = write_root(spark, os.path.join(scratch, "history"))
    base = os.path.join(scratch, "ingest")
    land(spark, f"{base}/landing", STAGED, 2)
    J.stream_order_ingest(spark, f"{base}/landing", f"{base}/state", history)
    # A later row gives order 101 another total, which revokes it.
    land(spark, f"{base}/landing", [(101, datetime(2025, 10, 1, 9, 40), D("8.25"))], 1, first=2)
    J.stream_order_ingest(spark, f"{base}/landing", f"{base}/state", history)
    assert J.append_ingested(spark, f"{base}/state", history) == 2
    assert J.append_ingested(spark, f"{base}/state", history) == 0
    stored = read_table(spark, history, "shop_orders").where("order_id >= 100").collect()
    assert sorted((r.order_id, r.total_amount) for r in stored) == [(100, D("5.00")), (102, D("3.00"))]
    assert all(r.employee_id is not None for r in stored)


def test_units_by_product_counts_each_line_once(spark, scratch):
    lines = [
        (1, 1, 7, 2, D("3.00")),
        (1, 1, 7, 2, D("3.00")),  # repeated row
        (2, 1, 7, 1, D("2.50")),
        (3, 2, 8, None, D("1.00")),
        (4, 2, 8, 4, D("1.00")),
        (5, 3, 9, 1, None),
    ]
    base = os.path.join(scratch, "units")
    for i, part in enumerate((lines[:1] + lines[3:], lines[1:3])):
        spark.createDataFrame(part, S.STAGED_ORDER_ITEMS).write.parquet(f"{base}/landing/piece={i}")
        result = J.stream_units_by_product(spark, f"{base}/landing", f"{base}/state")
    assert [tuple(r) for r in result.collect()] == [(7, 3, D("8.50")), (8, 4, D("4.00"))]


def test_all_versions_of_a_rejected_order_are_kept(spark, scratch):
    history = write_root(spark, os.path.join(scratch, "history"))
    base = os.path.join(scratch, "ingest")
    versions = [(200, datetime(2025, 10, 1, 9), D(total)) for total in ("1.00", "2.00", "3.00", "2.00")]
    land(spark, f"{base}/landing", [*versions, (None, None, None)], 2)
    J.stream_order_ingest(spark, f"{base}/landing", f"{base}/state", history)
    kept = spark.read.parquet(f"{base}/state/quarantine").collect()
    assert {(r.order_id, r.total_amount, r.copies, r.reason) for r in kept} == {
        (200, D("1.00"), 1, "conflicting_id"),
        (200, D("2.00"), 2, "conflicting_id"),
        (200, D("3.00"), 1, "conflicting_id"),
        (None, None, 1, "null_field"),
    }


# Invented lines: of an accepted order, of one that a later version revokes, repeated, and of an unknown order.
STAGED_LINES = [
    (100, 100, 1, 2, D("2.50")),
    (100, 100, 1, 2, D("2.50")),
    (101, 100, 2, 1, D("4.00")),
    (102, 105, 1, 1, D("1.00")),
    (103, 999, 1, 1, D("1.00")),
    (1, 100, 1, 1, D("1.00")),
]


def land_sales(spark, landing, orders, lines, first):
    land(spark, f"{landing}/staged_orders", orders, 1, first)
    spark.createDataFrame(lines, S.ORDER_ITEMS).write.parquet(f"{landing}/staged_order_items/piece={first}")


@pytest.mark.parametrize("cut", [1, 4, 7])
def test_sales_streams_load_the_same_rows_whatever_arrives_first(spark, scratch, cut, monkeypatch):
    history = write_root(spark, os.path.join(scratch, "history"))
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    # Lines come in the opposite order of their orders.
    lines = STAGED_LINES[::-1]
    land_sales(spark, landing, STAGED[:cut], lines[: 6 - cut % 6], 0)
    J.stream_sales(spark, landing, state)
    land_sales(spark, landing, STAGED[cut:], lines[6 - cut % 6 :], 1)
    J.stream_sales(spark, landing, state)

    # The first run stops after the orders were appended.
    def fail_at_lines(df, root, name):
        if name == "order_items":
            raise OSError("stopped for the test")
        append_table(df, root, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(J, "append_table", fail_at_lines)
        J.close_sales_streams(spark, state, history)
    for _ in range(2):
        found = {r.order_id: (r.line_count, r.line_revenue) for r in J.close_sales_streams(spark, state, history).collect()}
        assert found == {100: (2, D("9.00")), 101: (0, D("0.00")), 102: (0, D("0.00"))}
        orders = read_table(spark, history, "shop_orders").where("order_id >= 100").collect()
        assert sorted(r.order_id for r in orders) == [100, 101, 102]
        assert len({r.employee_id for r in orders if r.order_date.month == 10}) == 1
        assert sorted(r.order_item_id for r in read_table(spark, history, "order_items").where("order_id >= 100").collect()) == [100, 101]
    reasons = {r.order_item_id: r.reason for r in spark.read.parquet(f"{state}/quarantine/staged_order_items").collect()}
    assert reasons == {1: "id_exists", 102: "unknown_order", 103: "unknown_order"}


def test_no_cashier_appends_nothing(spark, scratch):
    history = write_root(spark, os.path.join(scratch, "history"), ROWS | {"employees": [(3, "E3", "Manager")]})
    land_sales(spark, f"{scratch}/landing", STAGED, STAGED_LINES, 0)
    J.stream_sales(spark, f"{scratch}/landing", f"{scratch}/state")
    with pytest.raises(NoCashier):
        J.close_sales_streams(spark, f"{scratch}/state", history)
    assert read_table(spark, history, "shop_orders").count() == 5 and read_table(spark, history, "order_items").count() == 6
