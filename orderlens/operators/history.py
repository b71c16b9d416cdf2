"""Comparisons between as-of dates and between extracts.

Customers are matched on ``user_id`` with NULL matching NULL, so the guest
pseudo-customer is compared with itself. Both dates are computed by one
aggregation over the fact (see ``customers.customer_snapshots_side_by_side``),
not by a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import to_double
from orderlens.functions.timeparse import parse_creation_time, utc_date
from orderlens.operators.customers import customer_snapshots_side_by_side
from orderlens.operators import orders as orders_mod
from orderlens.operators.orders import DateLike, as_date, drop_missing_keys
from orderlens.operators.rfm import rfm_from_snapshot
from orderlens.schemas import SUM_MONEY
from orderlens.session import materialize


def _check_order(first: DateLike, second: DateLike):
    d1, d2 = as_date(first), as_date(second)
    if not d1 < d2:
        raise ValueError(f"the first date must come before the second: {d1} >= {d2}")
    return d1, d2


def _pivot_dates(df: DataFrame, first, second, columns: list[str]) -> DataFrame:
    """One row per customer with each column at both dates, from rows of both dates.

    A single aggregation by ``user_id`` (NULL groups with NULL) instead of a
    self-join, so the input is computed once and nothing is joined.
    """
    at_first = F.col("as_of_date") == F.lit(first)
    at_second = F.col("as_of_date") == F.lit(second)
    aggs = [F.count_if(at_first).alias("_rows_first"), F.count_if(at_second).alias("_rows_second")]
    for c in columns:
        aggs.append(F.max(F.when(at_first, F.col(c))).alias(f"{c}_first"))
        aggs.append(F.max(F.when(at_second, F.col(c))).alias(f"{c}_second"))
    return df.groupBy("user_id").agg(*aggs).where(F.col("_rows_second") > 0)


def segment_migration(fact_exact: DataFrame, first: DateLike, second: DateLike) -> DataFrame:
    """Customers per (segment at the first date, segment at the second date) pair.

    A customer without a row at the first date comes from segment ``'none'``.
    """
    d1, d2 = _check_order(first, second)
    snaps = materialize(customer_snapshots_side_by_side(fact_exact, [d1, d2], windows=[90]))
    rfm = rfm_from_snapshot(snaps).select("user_id", "segment", "as_of_date")
    pairs = _pivot_dates(rfm, d1, d2, ["segment"])
    from_segment = F.when(F.col("_rows_first") > 0, F.col("segment_first")).otherwise(F.lit("none"))
    return pairs.groupBy(from_segment.alias("from_segment"), F.col("segment_second").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_value_change(fact_exact: DataFrame, first: DateLike, second: DateLike) -> DataFrame:
    """Per customer present at the second date: change in lifetime spend, orders and 90-day spend."""
    d1, d2 = _check_order(first, second)
    snaps = customer_snapshots_side_by_side(fact_exact, [d1, d2], windows=[90])
    both = _pivot_dates(snaps, d1, d2, ["ltv_to_date", "orders_to_date", "spend_last_90d"])
    zero = F.lit(0).cast(SUM_MONEY)
    return both.select(
        "user_id",
        to_double(F.col("ltv_to_date_second") - F.coalesce(F.col("ltv_to_date_first"), zero)).alias("ltv_change"),
        (F.col("orders_to_date_second") - F.coalesce(F.col("orders_to_date_first"), F.lit(0).cast(T.LongType()))).alias(
            "orders_change"
        ),
        to_double(F.col("spend_last_90d_second") - F.coalesce(F.col("spend_last_90d_first"), zero)).alias(
            "spend_90d_change"
        ),
        (F.col("_rows_first") == 0).alias("new_customer"),
    )


COMPARED = (
    "user_id",
    "restaurant_id",
    "order_date",
    "order_loyalty_flag",
    "gross_item_revenue",
    "lineitems_count",
    "option_revenue",
    "has_discount",
    "net_order_revenue",
)


def late_line_restatement(
    items: DataFrame, options: DataFrame, first_extract: DateLike, second_extract: DateLike
) -> DataFrame:
    """Orders new in, or restated by, the later extract compared with the earlier one.

    The earlier extract holds the item rows timed on or before its date and
    the options of their orders. Both versions of the fact come from one
    aggregation per order: item rows carry an "early" mark, and an order's
    options count in the earlier version whenever it has early key-complete
    lines (its id then occurs among the early rows). No second fact and no
    join between the two.
    """
    d1, _ = _check_order(first_extract, second_extract)
    ts = parse_creation_time(F.col("creation_time_utc"), items.schema["creation_time_utc"].dataType)
    marked = items.withColumn("_early", F.coalesce(utc_date(ts) <= F.lit(d1), F.lit(False)))
    item_rows = orders_mod._item_rows(marked, extra=["_early"])
    option_rows = orders_mod._option_rows(options).withColumn("_early", F.lit(None).cast(T.BooleanType()))
    early = F.col("_early")

    def early_only(c: str):
        return F.when(early, F.col(c))

    zero = F.lit(0).cast(SUM_MONEY)
    both = (
        item_rows.unionByName(option_rows)
        .groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("restaurant_id").alias("restaurant_id"),
            F.min("order_date").alias("order_date"),
            F.max("loyalty").alias("order_loyalty_flag"),
            F.coalesce(F.sum("item_amount"), zero).alias("gross_item_revenue"),
            F.coalesce(F.sum("option_amount"), zero).alias("option_revenue"),
            F.coalesce(F.max("discount"), F.lit(0)).alias("has_discount"),
            F.max("is_item").alias("has_items"),
            F.min(early_only("user_id")).alias("_b_user_id"),
            F.min(early_only("restaurant_id")).alias("_b_restaurant_id"),
            F.min(early_only("order_date")).alias("_b_order_date"),
            F.max(early_only("loyalty")).alias("_b_order_loyalty_flag"),
            F.coalesce(F.sum(early_only("item_amount")), zero).alias("_b_gross_item_revenue"),
            F.max(F.when(early, F.lit(1)).otherwise(F.lit(0))).alias("_has_early"),
        )
        .where(F.col("has_items") == 1)
    )
    lines = (
        drop_missing_keys(marked)
        .groupBy("order_id", "lineitem_id")
        .agg(F.max("_early").alias("_early"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lineitems_count"), F.count_if(F.col("_early")).alias("_b_lineitems_count"))
        .hint("merge")
    )
    had = F.col("_has_early") == 1
    facts = both.join(lines, on="order_id", how="left").withColumns(
        {
            "net_order_revenue": F.col("gross_item_revenue") + F.col("option_revenue"),
            "_b_option_revenue": F.when(had, F.col("option_revenue")),
            "_b_has_discount": F.when(had, F.col("has_discount")),
        }
    )
    facts = facts.withColumn(
        "_b_net_order_revenue", F.when(had, F.col("_b_gross_item_revenue") + F.col("_b_option_revenue"))
    )
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    change = F.when(~had, F.lit("new")).when(differs, F.lit("restated"))
    return (
        facts.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "order_id",
            "change",
            F.when(had, F.col("_b_order_date")).alias("order_date_before"),
            F.col("order_date").alias("order_date_after"),
            to_double(F.col("_b_net_order_revenue")).alias("net_before"),
            to_double(F.col("net_order_revenue")).alias("net_after"),
        )
    )
