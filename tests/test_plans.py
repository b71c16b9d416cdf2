"""Physical plans: pruning and pushdown reach the scan, no Python in batch plans, bounded top-k."""

import os

import pytest

from orderlens.operators import customers, orders, reports
from orderlens.plans import runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_reads_only_needed_columns_and_runs_in_the_jvm(spark, folder):
    p = plan(runs.fact_order_revenue(spark, folder))
    schemas = [line for line in p.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 3  # items (wide), items (the two keys), options
    assert not any("item_name" in s or "option_name" in s for s in schemas)
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(lineitem_id)]" in p
    assert "Python" not in p and "ArrowEval" not in p
    # The line count joins on the existing order_id partitioning: three shuffles in all
    # (wide rows by order, narrow key pairs, narrow counts), none of them for the join.
    assert "SortMergeJoin" in p and p.count("Exchange hashpartitioning") == 3


def test_snapshot_is_one_aggregation_without_joins(spark, folder):
    fact = orders.order_fact_exact(*runs._orders(spark, folder))
    p = plan(customers.customer_daily_snapshot(fact, runs.DEFAULT_AS_OF))
    assert "Join" not in p
    assert "Window" not in p


def test_top_k_is_planned_as_take_ordered(spark, folder):
    fact = orders.order_fact_exact(*runs._orders(spark, folder))
    snap = customers.customer_snapshot_exact(fact, runs.DEFAULT_AS_OF)
    assert "TakeOrderedAndProject" in plan(reports.top_customers_ltv(snap, 50))


def test_as_of_filter_prunes_partitions(spark, scratch, folder):
    from orderlens.plans import curate


    fact = orders.order_fact_exact(*runs._orders(spark, folder))
    for d in (runs.COMPARE_FROM, runs.DEFAULT_AS_OF):
        curate.publish_fact_partition(fact, scratch, d)
    published = curate.read_published_fact(spark, scratch)
    p = plan(published.where(published.as_of_date == runs.DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(as_of_date" in p


CROSS = ("NestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize(
    "name",
    [
        "fact_order_revenue", "customer_daily_snapshot", "customer_rfm_daily", "rfm_members_only",
        "customer_rfm_daily_approx", "rfm_backfill", "segment_migration", "customer_value_change",
        "late_line_restatement", "revenue_reconciliation", "unmatched_option_lines", "orphan_option_orders",
        "conflicting_order_attributes", "holiday_order_kpis", "location_perf_backfill",
    ],
)
def test_no_cross_joins(spark, folder, name):
    p = plan(getattr(runs, name)(spark, folder))
    assert not any(c in p for c in CROSS)


def test_stored_snapshot_scoring_joins_on_the_date(spark, scratch, folder):
    from orderlens.operators import rfm
    from orderlens.schemas import CURATED
    from orderlens.sources.layout import overwrite_partition, read_dataset

    fact = orders.order_fact_exact(*runs._orders(spark, folder))
    overwrite_partition(customers.customer_daily_snapshot(fact, runs.DEFAULT_AS_OF), scratch, "customer_daily_snapshot", runs.DEFAULT_AS_OF)
    snap = read_dataset(spark, scratch, "customer_daily_snapshot", CURATED["customer_daily_snapshot"])
    p = plan(rfm.rfm_from_snapshot(snap.where(snap.as_of_date == runs.DEFAULT_AS_OF)))
    assert not any(c in p for c in CROSS)
