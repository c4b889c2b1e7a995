"""Physical plans: built-in expressions only, top-k without a full sort, pruned and pushed scans."""

from __future__ import annotations

import os

import pytest
from steeped.jobs import reports as RJ


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", [RJ.top_products_by_units, RJ.top_products_by_revenue, RJ.top_ingredients, RJ.peak_sales_days, RJ.top_product_pairs])
def test_top_k_is_take_ordered(spark, root, job):
    text = plan(job(spark, root))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [getattr(RJ, n) for n in dir(RJ) if not n.startswith("_") and callable(getattr(RJ, n)) and n not in ("DataFrame", "SparkSession", "read_table")])
def test_no_python_in_reports(spark, root, job):
    text = plan(job(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(RJ.total_revenue(spark, root))
    assert "ReadSchema: struct<total_amount:decimal(10,2)>" in text


def test_filter_reaches_the_scan(spark, root):
    text = plan(RJ.cashier_performance(spark, root))
    assert "PushedFilters: [IsNotNull(role), EqualTo(role,Cashier)" in text


def test_fact_is_aggregated_before_the_recipe_join(spark, root):
    df = RJ.top_ingredients(spark, root)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    first_join = optimized.find("Join")
    assert optimized.find("Aggregate", first_join) > first_join


def test_small_roster_is_sent_to_the_orders(spark, root):
    from steeped.jobs.operations import assign_daily_cashier

    text = plan(assign_daily_cashier(spark, root))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
