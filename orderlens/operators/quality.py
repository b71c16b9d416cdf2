"""Data-quality views of the raw order tables.

The curated build drops rows without keys, cannot date rows with unreadable
times, keeps options whose line is unknown, drops options whose order has no
lines, picks one customer and location per order, and counts repeated lines
each time. These views show each of those cases instead of losing them
silently, and a reconciliation ties the published totals together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import line_amount, to_double
from orderlens.functions.timeparse import parse_creation_time
from orderlens.operators.orders import date_lit, drop_missing_keys
from orderlens.schemas import EXPECTED_RAW_TYPES, SUM_MONEY

ITEM_COLUMNS = [
    "order_id",
    "lineitem_id",
    "user_id",
    "restaurant_id",
    "creation_time_utc",
    "is_loyalty",
    "item_price",
    "item_quantity",
    "item_name",
]


def quarantine_bad_order_rows(items: DataFrame) -> DataFrame:
    """Item rows the build drops or cannot date, each with the first reason that applies."""
    ts = parse_creation_time(F.col("creation_time_utc"), items.schema["creation_time_utc"].dataType)
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(F.col("lineitem_id").isNull(), F.lit("missing_lineitem_id"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return items.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*ITEM_COLUMNS, "reason")


def _option_amount() -> F.Column:
    return line_amount(F.col("option_price"), F.col("option_quantity"))


def _zero() -> F.Column:
    return F.lit(0).cast(SUM_MONEY)


def orphan_option_orders(items: DataFrame, options: DataFrame) -> DataFrame:
    """Orders with options but no usable item line; their option revenue is left out of the fact."""
    no_money = F.lit(None).cast(SUM_MONEY)
    item_orders = drop_missing_keys(items).select(
        "order_id",
        F.lit(1).alias("item"),
        no_money.alias("amount"),
        F.lit(None).cast(T.IntegerType()).alias("discount"),
        F.lit(0).alias("option"),
    )
    option_orders = drop_missing_keys(options).select(
        "order_id",
        F.lit(0).alias("item"),
        _option_amount().alias("amount"),
        F.when(F.col("option_price") < 0, F.lit(1)).otherwise(F.lit(0)).alias("discount"),
        F.lit(1).alias("option"),
    )
    return (
        item_orders.unionByName(option_orders)
        .groupBy("order_id")
        .agg(
            F.max("item").alias("has_items"),
            F.sum("option").cast(T.LongType()).alias("option_rows"),
            F.coalesce(F.sum("amount"), _zero()).alias("option_revenue"),
            F.coalesce(F.max("discount"), F.lit(0)).alias("has_discount"),
        )
        .where((F.col("has_items") == 0) & (F.col("option_rows") > 0))
        .select("order_id", "option_rows", to_double(F.col("option_revenue")).alias("option_revenue"), "has_discount")
    )


def unmatched_option_lines(items: DataFrame, options: DataFrame) -> DataFrame:
    """Options whose order has item lines, none of them with the option's line number."""
    item_lines = drop_missing_keys(items).select(
        "order_id",
        "lineitem_id",
        F.lit(1).alias("item"),
        F.lit(0).alias("option"),
        F.lit(None).cast(SUM_MONEY).alias("amount"),
    )
    option_lines = drop_missing_keys(options).select(
        "order_id",
        "lineitem_id",
        F.lit(0).alias("item"),
        F.lit(1).alias("option"),
        _option_amount().alias("amount"),
    )
    rows = item_lines.unionByName(option_lines)
    per_line = rows.groupBy("order_id", "lineitem_id").agg(
        F.max("item").alias("line_has_item"),
        F.sum("option").cast(T.LongType()).alias("option_rows"),
        F.coalesce(F.sum("amount"), _zero()).alias("option_revenue"),
    )
    # Per order, after the roll-up: at most one row per distinct line number.
    order_has_items = F.max("line_has_item").over(Window.partitionBy("order_id"))
    return (
        per_line.withColumn("order_has_items", order_has_items)
        .where((F.col("order_has_items") == 1) & (F.col("line_has_item") == 0) & (F.col("option_rows") > 0))
        .select("order_id", "lineitem_id", "option_rows", to_double(F.col("option_revenue")).alias("option_revenue"))
    )


def conflicting_order_attributes(items: DataFrame) -> DataFrame:
    """Orders whose lines name more than one customer or location, with the kept values."""
    return (
        drop_missing_keys(items)
        .groupBy("order_id")
        .agg(
            F.count_distinct("user_id").alias("user_ids"),
            F.count_distinct("restaurant_id").alias("restaurant_ids"),
            F.min("user_id").alias("kept_user_id"),
            F.min("restaurant_id").alias("kept_restaurant_id"),
        )
        .where((F.col("user_ids") > 1) | (F.col("restaurant_ids") > 1))
    )


def duplicate_item_lines(items: DataFrame) -> DataFrame:
    """Order lines held by more than one item row, with their distinct versions and revenue."""
    versions = (
        drop_missing_keys(items)
        .groupBy(*ITEM_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn(
            "amount",
            line_amount(F.col("item_price"), F.col("item_quantity")) * F.col("copies").cast(T.DecimalType(20, 0)),
        )
    )
    return (
        versions.groupBy("order_id", "lineitem_id")
        .agg(
            F.sum("copies").alias("item_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum("amount"), _zero()).alias("item_revenue"),
        )
        .where(F.col("item_rows") > 1)
        .select(
            "order_id",
            "lineitem_id",
            "item_rows",
            "distinct_rows",
            to_double(F.col("item_revenue")).alias("item_revenue"),
        )
    )


def revenue_reconciliation(fact_exact: DataFrame, as_of, snapshot: DataFrame, locations: DataFrame) -> DataFrame:
    """One row tying out order counts and revenue across fact, customer snapshot and locations."""
    d = date_lit(as_of)
    zero_long = F.lit(0).cast(T.LongType())
    # One tagged row stream and one aggregate: no join between the three totals.
    rows = (
        fact_exact.select(
            F.lit("fact").alias("src"),
            F.lit(1).cast(T.LongType()).alias("orders"),
            F.col("net_order_revenue").cast(SUM_MONEY).alias("revenue"),
            (F.col("order_date") <= d).alias("dated"),
        )
        .unionByName(
            snapshot.select(
                F.lit("customer").alias("src"),
                F.col("orders_to_date").cast(T.LongType()).alias("orders"),
                F.col("ltv_to_date").cast(SUM_MONEY).alias("revenue"),
                F.lit(None).cast(T.BooleanType()).alias("dated"),
            )
        )
        .unionByName(
            locations.select(
                F.lit("location").alias("src"),
                F.col("orders_to_date").cast(T.LongType()).alias("orders"),
                F.col("revenue_to_date").cast(SUM_MONEY).alias("revenue"),
                F.lit(None).cast(T.BooleanType()).alias("dated"),
            )
        )
    )

    def total(column: str, cond: F.Column, zero: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(column))), zero)

    is_fact = F.col("src") == "fact"
    is_dated = is_fact & F.coalesce(F.col("dated"), F.lit(False))
    joined = rows.agg(
        total("orders", is_fact, zero_long).alias("fact_orders"),
        total("revenue", is_fact, _zero()).alias("fact_revenue"),
        total("orders", is_dated, zero_long).alias("dated_orders"),
        total("revenue", is_dated, _zero()).alias("dated_revenue"),
        total("orders", F.col("src") == "customer", zero_long).alias("customer_orders"),
        total("revenue", F.col("src") == "customer", _zero()).alias("customer_revenue"),
        total("orders", F.col("src") == "location", zero_long).alias("location_orders"),
        total("revenue", F.col("src") == "location", _zero()).alias("location_revenue"),
    )

    def close(a: str, b: str) -> F.Column:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        return F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y), F.lit(1e-300))

    balanced = (
        (F.col("dated_orders") == F.col("customer_orders"))
        & (F.col("dated_orders") == F.col("location_orders"))
        & (close("dated_revenue", "customer_revenue") | (F.col("dated_revenue") == F.col("customer_revenue")))
        & (close("dated_revenue", "location_revenue") | (F.col("dated_revenue") == F.col("location_revenue")))
    )
    return joined.select(
        F.col("fact_orders").cast(T.LongType()).alias("fact_orders"),
        to_double(F.col("fact_revenue")).alias("fact_revenue"),
        F.col("dated_orders").cast(T.LongType()).alias("dated_orders"),
        to_double(F.col("dated_revenue")).alias("dated_revenue"),
        F.col("customer_orders").cast(T.LongType()).alias("customer_orders"),
        to_double(F.col("customer_revenue")).alias("customer_revenue"),
        F.col("location_orders").cast(T.LongType()).alias("location_orders"),
        to_double(F.col("location_revenue")).alias("location_revenue"),
        balanced.alias("balanced"),
    )


def raw_schema_check(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """Compare each raw table's column types with what the curated build needs.

    Only schemas (metadata) are compared; no data is read.
    """
    rows = []
    for table, expected in EXPECTED_RAW_TYPES.items():
        found = {}
        if table in tables:
            found = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for column in list(expected) + [c for c in found if c not in expected]:
            want = expected.get(column)
            have = found.get(column)
            ok = want is None or (have is not None and have in want)
            rows.append((table, column, " or ".join(want) if want else None, have, ok))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)
