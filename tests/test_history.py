"""The one-pass restatement against building both facts and comparing them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlens.functions.timeparse import parse_creation_time, utc_date
from orderlens.operators import customers, history, orders
from orderlens.plans import runs
from tests.fixtures import edge_tables


def earlier_extract(items, options, first):
    """Item rows timed on or before a date, and the options of their orders."""
    ts = parse_creation_time(F.col("creation_time_utc"), items.schema["creation_time_utc"].dataType)
    early = items.where(utc_date(ts) <= F.lit(orders.as_date(first)))
    return early, options.join(early.where("order_id is not null").select("order_id"), "order_id", "left_semi")


def two_fact_restatement(items, options, first):
    early_items, early_options = earlier_extract(items, options, first)
    before = orders.order_fact_exact(early_items, early_options)
    after = orders.order_fact_exact(items, options)
    b = before.select(F.col("order_id").alias("_oid"), *[F.col(c).alias(f"_b_{c}") for c in history.COMPARED])
    joined = after.join(b, after["order_id"] == b["_oid"], "left")
    differs = F.lit(False)
    for c in history.COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    change = F.when(F.col("_oid").isNull(), F.lit("new")).when(differs, F.lit("restated"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "order_id",
            "change",
            F.col("_b_order_date").alias("order_date_before"),
            F.col("order_date").alias("order_date_after"),
            F.col("_b_net_order_revenue").cast("double").alias("net_before"),
            F.col("net_order_revenue").cast("double").alias("net_after"),
        )
    )


def test_one_pass_equals_two_facts(spark, data_dir):
    items, options = runs._orders(spark, os.path.join(data_dir, "odd"))
    for first in (runs.COMPARE_FROM, runs.BACKFILL_FROM):
        got = sorted(tuple(r) for r in history.late_line_restatement(items, options, first, runs.DEFAULT_AS_OF).collect())
        want = sorted(tuple(r) for r in two_fact_restatement(items, options, first).collect())
        assert got == want


def test_side_by_side_snapshots_equal_single_dates(spark):
    fact = orders.order_fact_exact(*edge_tables(spark))
    days = [dt.date(2024, 1, 1), dt.date(2024, 3, 31)]
    both = customers.customer_snapshots_side_by_side(fact, days)
    single = [customers.customer_snapshot_exact(fact, d) for d in days]
    want = single[0].unionByName(single[1])
    assert sorted(map(str, both.collect())) == sorted(map(str, want.select(both.columns).collect()))


def test_value_change_by_hand(spark):
    """u1 had spent 12 by 29 February and spent 17 and 26 in March, when the first guest order of 7 came too."""
    fact = orders.order_fact_exact(*edge_tables(spark))
    rows = {r.user_id: tuple(r)[1:] for r in history.customer_value_change(fact, "2024-02-29", "2024-03-31").collect()}
    assert rows == {
        "u1": (43.0, 2, 43.0, False),
        "u2": (0.0, 0, 0.0, False),
        "u3": (0.0, 0, 0.0, False),
        "u5": (0.0, 0, 0.0, False),
        None: (7.0, 1, 0.0, True),
    }
