"""Forecasts: exact values on built history, and accuracy on held-out days of the real tables."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from steeped import schema as S
from steeped.plans import forecast as P
from steeped.sources.tables import read_table
from tests.fixtures import frames


def test_weekday_profile_forecast(spark):
    start = date(2025, 1, 6)  # a Monday
    rows, oid = [], 0
    for d in range(56):
        day = start + timedelta(days=d)
        for _ in range(day.weekday() + 1):  # Monday 1 order ... Sunday 7 orders
            oid += 1
            rows.append((oid, datetime(day.year, day.month, day.day, 10), D("1.00"), 1))
    orders = spark.createDataFrame(rows, S.SHOP_ORDERS)
    got = P.forecast_daily_orders(orders, horizon=7).collect()
    assert [r.forecast_orders for r in got] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    assert str(got[0].forecast_day) == "2025-03-03"


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    orders = read_table(spark, root, "shop_orders").where(F.col("order_date").isNotNull())
    last = orders.agg(F.max(F.to_date("order_date"))).first()[0]
    cutoff = last - timedelta(days=28)
    history = orders.where(F.to_date("order_date") <= F.lit(cutoff))
    actual = {r[0]: r[1] for r in orders.where(F.to_date("order_date") > F.lit(cutoff)).groupBy(F.to_date("order_date")).count().collect()}
    forecast = {r.forecast_day: r.forecast_orders for r in P.forecast_daily_orders(history).collect()}
    days = sorted(forecast)
    flat = history.groupBy(F.to_date("order_date")).count().agg(F.avg("count")).first()[0]
    err = sum(abs(forecast[d] - actual.get(d, 0)) for d in days) / len(days)
    err_flat = sum(abs(flat - actual.get(d, 0)) for d in days) / len(days)
    assert err <= err_flat * 1.05


def test_ingredient_demand_flags_restock(spark):
    t = frames(spark)
    out = {r.ingredient_id: r for r in P.forecast_ingredient_demand(t["shop_orders"], t["order_items"], t["product_recipe"], t["inventory"], weeks=60).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[4].forecast_weekly_use == 0.0 and not out[4].restock
    assert out[3].restock  # negative stock while used


def brute_force_usage(t):
    recipe = {(r[0], r[1]): r[2] for r in t["product_recipe"]}
    lines = {r[0]: r for r in t["order_items"]}
    use: dict[int, D] = {}
    for (pid, iid), qpu in recipe.items():
        for line in lines.values():
            if line[2] == pid:
                use[iid] = use.get(iid, D("0")) + line[3] * qpu
    for m in t["modifications"]:
        line = lines.get(m[1])
        kind = m[3].strip().upper()
        if line is None:
            continue
        if kind in ("ADD", "EXTRA", "LESS"):
            use[m[2]] = use.get(m[2], D("0")) + line[3] * (m[4] or D("0"))
        elif kind == "REMOVE":
            use[m[2]] = use.get(m[2], D("0")) - line[3] * recipe.get((line[2], m[2]), D("0"))
    return use


def test_usage_with_modifications_matches_brute_force(spark):
    from tests.fixtures import ROWS

    rows = {k: list(v) for k, v in ROWS.items()}
    rows["modifications"] += [
        (3, 5, 3, " less", D("-0.5"), None),
        (4, 6, 2, "ADD", D("1.0"), D("0.75")),
        (5, 99, 2, "ADD", D("1.0"), None),  # a line that does not exist
        (6, 3, 1, "DOUBLE", D("1.0"), None),  # an unknown type
    ]
    t = frames(spark, rows)
    got = {r.ingredient_id: r for r in P.ingredient_usage_with_modifications(t["order_items"], t["product_recipe"], t["modifications"], t["inventory"]).collect()}
    expected = brute_force_usage(rows)
    assert {k: v.net_use for k, v in got.items() if v.net_use != 0 or k in expected} == {k: v for k, v in expected.items()}
    assert sum(v.modifications_ignored for v in got.values()) == 2


def test_ingredient_forecast_beats_flat_mean_on_held_out_week(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    orders = read_table(spark, root, "shop_orders")
    lines = read_table(spark, root, "order_items")
    recipe = read_table(spark, root, "product_recipe")
    inventory = read_table(spark, root, "inventory")
    weekly = P.weekly_ingredient_usage(orders, lines, recipe)
    weeks = sorted(r[0] for r in weekly.select("week").distinct().collect())
    held_out = weeks[-2]  # the last complete week
    history = orders.where(F.col("order_date") < F.lit(held_out).cast("timestamp_ntz"))
    forecast = {r.ingredient_id: r.forecast_weekly_use for r in P.forecast_ingredient_demand(history, lines, recipe, inventory).collect()}
    actual = {r.ingredient_id: float(r.used) for r in weekly.where(F.col("week") == F.lit(held_out)).collect()}
    past = weekly.where(F.col("week") < F.lit(held_out))
    flat = {r[0]: float(r[1]) / len([w for w in weeks if w < held_out]) for r in past.groupBy("ingredient_id").agg(F.sum("used")).collect()}
    ids = set(actual) | set(forecast)
    err = sum(abs(forecast.get(i, 0.0) - actual.get(i, 0.0)) for i in ids)
    err_flat = sum(abs(flat.get(i, 0.0) - actual.get(i, 0.0)) for i in ids)
    assert err <= err_flat * 1.05
