"""Declared schemas of the source tables and the four curated datasets.

Source tables are read with these schemas where the reader allows it, so a
changed column type shows up as a check failure instead of a silent cast.
The curated schemas are the published shape of each dataset; the
``as_of_date`` partition column is listed last.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Money as stored in the source database."""

SUM_MONEY = T.DecimalType(38, 2)
"""Money while it is being summed: exact, so totals do not depend on row order."""

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("lineitem_id", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("creation_time_utc", T.StringType()),
        T.StructField("is_loyalty", T.BooleanType()),
        T.StructField("item_price", MONEY),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("item_name", T.StringType()),
    ]
)

ORDER_ITEM_OPTIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("lineitem_id", T.IntegerType()),
        T.StructField("option_price", MONEY),
        T.StructField("option_quantity", T.IntegerType()),
        T.StructField("option_name", T.StringType()),
    ]
)

DATE_DIM = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("month_of_year", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter_of_year", T.IntegerType()),
        T.StructField("calendar_year", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

SOURCE_TABLES = {
    "order_items": ORDER_ITEMS,
    "order_item_options": ORDER_ITEM_OPTIONS,
    "date_dim": DATE_DIM,
}

# Column types the curated build needs from each raw table. A column may be
# accepted in more than one type; other columns are carried but not needed.
EXPECTED_RAW_TYPES: dict[str, dict[str, tuple[str, ...]]] = {
    "order_items": {
        "order_id": ("bigint",),
        "lineitem_id": ("int",),
        "user_id": ("string",),
        "restaurant_id": ("string",),
        "creation_time_utc": ("string", "timestamp", "timestamp_ntz"),
        "is_loyalty": ("boolean",),
        "item_price": ("decimal(18,2)",),
        "item_quantity": ("int",),
    },
    "order_item_options": {
        "order_id": ("bigint",),
        "lineitem_id": ("int",),
        "option_price": ("decimal(18,2)",),
        "option_quantity": ("int",),
    },
    "date_dim": {
        "date_key": ("date",),
    },
}

FACT_ORDER_REVENUE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_loyalty_flag", T.IntegerType()),
        T.StructField("gross_item_revenue", T.DoubleType()),
        T.StructField("lineitems_count", T.LongType()),
        T.StructField("option_revenue", T.DoubleType()),
        T.StructField("has_discount", T.IntegerType()),
        T.StructField("net_order_revenue", T.DoubleType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

CUSTOMER_DAILY_SNAPSHOT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ltv_to_date", T.DoubleType()),
        T.StructField("orders_to_date", T.LongType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("loyal_orders_to_date", T.LongType()),
        T.StructField("days_since_last_order", T.IntegerType()),
        T.StructField("spend_last_30d", T.DoubleType()),
        T.StructField("orders_last_30d", T.LongType()),
        T.StructField("spend_last_60d", T.DoubleType()),
        T.StructField("orders_last_60d", T.LongType()),
        T.StructField("spend_last_90d", T.DoubleType()),
        T.StructField("orders_last_90d", T.LongType()),
        T.StructField("loyalty_flag", T.IntegerType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

CUSTOMER_RFM_DAILY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency_90d", T.LongType()),
        T.StructField("monetary_90d", T.DoubleType()),
        T.StructField("loyalty_flag", T.IntegerType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

LOCATION_DAILY_PERF = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("revenue_to_date", T.DoubleType()),
        T.StructField("orders_to_date", T.LongType()),
        T.StructField("aov_to_date", T.DoubleType()),
        T.StructField("loyalty_order_share", T.DoubleType()),
        T.StructField("discounted_orders_to_date", T.LongType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

CURATED = {
    "fact_order_revenue": FACT_ORDER_REVENUE,
    "customer_daily_snapshot": CUSTOMER_DAILY_SNAPSHOT,
    "customer_rfm_daily": CUSTOMER_RFM_DAILY,
    "location_daily_perf": LOCATION_DAILY_PERF,
}

EXTRACT_LOG = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("extract_date", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("as_of_date", T.StringType()),
    ]
)


def columns_of(schema: T.StructType, *, without: tuple[str, ...] = ()) -> list[str]:
    """Column names of a schema in declared order, leaving out ``without``."""
    return [f.name for f in schema.fields if f.name not in without]
