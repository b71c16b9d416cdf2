"""Order lines and the order revenue fact.

The fact has one row per order: the customer and location its lines name,
its date and loyalty flag, item revenue, add-on and discount revenue from
its options, and the net of the two. It is not cut at the as-of date: every
order of the extract is in it, including undated orders and orders dated
after the as-of date; the customer and location datasets apply the cut.

Items and options are rolled up in a single aggregation over their union,
keyed by ``order_id``: one shuffle of the wide rows, and the partial
aggregation before the shuffle absorbs orders with many lines. Options
whose order has no usable item line are dropped after the roll-up. The
distinct line count is a separate narrow aggregation of the two key
columns, joined on the same partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import line_amount, to_double
from orderlens.functions.timeparse import parse_creation_time, utc_date
from orderlens.schemas import SUM_MONEY

DateLike = dt.date | str

KEYS = ("order_id", "lineitem_id")


def as_date(value: DateLike) -> dt.date:
    """A date given as ``datetime.date`` or ``'YYYY-MM-DD'`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: DateLike) -> Column:
    """A date literal column."""
    return F.lit(as_date(value))


def loyalty_flag(value: Column) -> Column:
    """1 for a loyalty line, 0 for a non-loyalty line, NULL when unknown or unreadable."""
    return value.try_cast(T.BooleanType()).cast(T.IntegerType())


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Rows with both ``order_id`` and ``lineitem_id`` present."""
    return df.where(F.col("order_id").isNotNull() & F.col("lineitem_id").isNotNull())


def clean_order_lines(items: DataFrame) -> DataFrame:
    """Key-complete order lines with parsed UTC time, order date and line revenue.

    Repeated rows stay repeated; ids are kept exactly as stored.
    """
    creation_type = items.schema["creation_time_utc"].dataType
    creation_ts = parse_creation_time(F.col("creation_time_utc"), creation_type)
    return (
        drop_missing_keys(items)
        .withColumn("creation_ts", creation_ts)
        .select(
            "order_id",
            "lineitem_id",
            "user_id",
            "restaurant_id",
            "creation_ts",
            utc_date(F.col("creation_ts")).alias("order_date"),
            "is_loyalty",
            to_double(line_amount(F.col("item_price"), F.col("item_quantity"))).alias("item_revenue"),
        )
    )


def _item_rows(items: DataFrame, extra: tuple | list = ()) -> DataFrame:
    creation_type = items.schema["creation_time_utc"].dataType
    creation_ts = parse_creation_time(F.col("creation_time_utc"), creation_type)
    return drop_missing_keys(items).select(
        *extra,
        "order_id",
        "lineitem_id",
        "user_id",
        "restaurant_id",
        utc_date(creation_ts).alias("order_date"),
        loyalty_flag(F.col("is_loyalty")).alias("loyalty"),
        line_amount(F.col("item_price"), F.col("item_quantity")).alias("item_amount"),
        F.lit(None).cast(SUM_MONEY).alias("option_amount"),
        F.lit(None).cast(T.IntegerType()).alias("discount"),
        F.lit(1).alias("is_item"),
    )


def _option_rows(options: DataFrame) -> DataFrame:
    # Options take part by order only, so their line number is blanked: it
    # must not count as an order line.
    return drop_missing_keys(options).select(
        "order_id",
        F.lit(None).cast(T.IntegerType()).alias("lineitem_id"),
        F.lit(None).cast(T.StringType()).alias("user_id"),
        F.lit(None).cast(T.StringType()).alias("restaurant_id"),
        F.lit(None).cast(T.DateType()).alias("order_date"),
        F.lit(None).cast(T.IntegerType()).alias("loyalty"),
        F.lit(None).cast(SUM_MONEY).alias("item_amount"),
        line_amount(F.col("option_price"), F.col("option_quantity")).alias("option_amount"),
        F.when(F.col("option_price") < 0, F.lit(1)).otherwise(F.lit(0)).alias("discount"),
        F.lit(0).alias("is_item"),
    )


def distinct_line_counts(items: DataFrame) -> DataFrame:
    """Per order, the number of distinct line numbers among its key-complete item rows.

    Counted on the two key columns alone (narrow rows, hash aggregation,
    duplicates removed on each map task before the shuffle).
    """
    return (
        drop_missing_keys(items)
        .select("order_id", "lineitem_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lineitems_count"))
    )


def order_fact_exact(items: DataFrame, options: DataFrame) -> DataFrame:
    """The order fact with exact (decimal) money columns and no as-of stamp.

    Customer ids and location codes are the smallest non-NULL value among an
    order's lines, compared as stored: deterministic, and a value one of the
    lines holds. Every other operator that needs order totals starts here,
    so sums stay exact until they are published.

    The distinct line count comes from its own narrow aggregation joined on
    ``order_id``; both sides are already partitioned by ``order_id``, so the
    join adds no shuffle, and consumers that do not read the count skip it.
    """
    rows = _item_rows(items).unionByName(_option_rows(options))
    totals = (
        rows.groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("restaurant_id").alias("restaurant_id"),
            F.min("order_date").alias("order_date"),
            F.max("loyalty").alias("order_loyalty_flag"),
            F.coalesce(F.sum("item_amount"), F.lit(0).cast(SUM_MONEY)).alias("gross_item_revenue"),
            F.coalesce(F.sum("option_amount"), F.lit(0).cast(SUM_MONEY)).alias("option_revenue"),
            F.coalesce(F.max("discount"), F.lit(0)).alias("has_discount"),
            F.max("is_item").alias("has_items"),
        )
        .where(F.col("has_items") == 1)
    )
    # A merge join: both sides are partitioned and sorted by order_id already, and the
    # counts grow with the orders, so broadcasting them would not pay.
    lines = distinct_line_counts(items).hint("merge")
    return totals.join(lines, on="order_id", how="left").select(
        "order_id",
        "user_id",
        "restaurant_id",
        "order_date",
        "order_loyalty_flag",
        "gross_item_revenue",
        "lineitems_count",
        "option_revenue",
        "has_discount",
        (F.col("gross_item_revenue") + F.col("option_revenue")).cast(SUM_MONEY).alias("net_order_revenue"),
    )


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order, from its item lines alone: customer, location, date, loyalty, item revenue, lines."""
    totals = (
        _item_rows(items)
        .groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("restaurant_id").alias("restaurant_id"),
            F.min("order_date").alias("order_date"),
            F.max("loyalty").alias("order_loyalty_flag"),
            F.coalesce(F.sum("item_amount"), F.lit(0).cast(SUM_MONEY)).alias("gross_item_revenue"),
        )
    )
    return totals.join(distinct_line_counts(items).hint("merge"), on="order_id", how="left").select(
        "order_id",
        "user_id",
        "restaurant_id",
        "order_date",
        "order_loyalty_flag",
        to_double(F.col("gross_item_revenue")).alias("gross_item_revenue"),
        "lineitems_count",
    )


def order_option_rollup(options: DataFrame) -> DataFrame:
    """Per order, from its options alone (whatever their line number): option revenue and discount flag.

    Orders with options but no item lines are included here; the fact drops them.
    """
    return (
        _option_rows(options)
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum("option_amount"), F.lit(0).cast(SUM_MONEY)).alias("option_revenue"),
            F.coalesce(F.max("discount"), F.lit(0)).alias("has_discount"),
        )
        .select("order_id", to_double(F.col("option_revenue")).alias("option_revenue"), "has_discount")
    )


MONEY_COLUMNS = ("gross_item_revenue", "option_revenue", "net_order_revenue")


def publish_fact(fact_exact: DataFrame, as_of: DateLike) -> DataFrame:
    """The published fact: money as doubles and the as-of date stamped."""
    return fact_exact.select(
        "order_id",
        "user_id",
        "restaurant_id",
        "order_date",
        "order_loyalty_flag",
        to_double(F.col("gross_item_revenue")).alias("gross_item_revenue"),
        "lineitems_count",
        to_double(F.col("option_revenue")).alias("option_revenue"),
        "has_discount",
        to_double(F.col("net_order_revenue")).alias("net_order_revenue"),
        date_lit(as_of).alias("as_of_date"),
    )


def fact_from_published(fact: DataFrame) -> DataFrame:
    """Read a published fact back with exact money columns, for further sums."""
    return fact.withColumns({c: F.col(c).cast(SUM_MONEY) for c in MONEY_COLUMNS})


def fact_order_revenue(items: DataFrame, options: DataFrame, as_of: DateLike) -> DataFrame:
    """One row per order, stamped with the as-of date; see the module notes."""
    return publish_fact(order_fact_exact(items, options), as_of)


def orders_up_to(fact: DataFrame, as_of: DateLike) -> DataFrame:
    """Orders dated on or before the as-of date; undated orders drop out."""
    return fact.where(F.col("order_date") <= date_lit(as_of))


def orders_outside_as_of(fact_exact: DataFrame, as_of: DateLike) -> DataFrame:
    """Orders counted by the headline reports but not by customer or location datasets."""
    d = date_lit(as_of)
    reason = F.when(F.col("order_date").isNull(), F.lit("undated")).when(F.col("order_date") > d, F.lit("after_as_of"))
    return (
        fact_exact.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "order_id",
            "order_date",
            "user_id",
            "restaurant_id",
            to_double(F.col("net_order_revenue")).alias("net_order_revenue"),
            "reason",
        )
    )
