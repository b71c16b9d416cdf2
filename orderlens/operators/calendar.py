"""Order figures by calendar attributes and customer cohorts.

The calendar table (one row per day: weekday, weekend and holiday flags)
is joined to daily sums, not to single orders: orders are summed by date
(and location) first, so the join is small on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import ratio, to_double
from orderlens.operators.orders import DateLike, date_lit, orders_up_to


def _daily_with_calendar(fact: DataFrame, keys: list[str], calendar: DataFrame, columns: list) -> DataFrame:
    """``orders`` and ``_revenue`` for each date and ``keys``, with the date's calendar ``columns``."""
    daily = fact.groupBy("order_date", *keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_order_revenue").alias("_revenue"))
    return daily.join(calendar.select(F.col("date_key").alias("order_date"), *columns), on="order_date", how="left")


def holiday_order_kpis(fact_exact: DataFrame, calendar: DataFrame, as_of: DateLike) -> DataFrame:
    """Orders, revenue and AOV on company holidays, weekends and other days, up to D.

    A holiday on a weekend counts as a holiday. Order dates missing from the
    calendar form the day type ``not_in_calendar``. ``orders_per_day`` is per
    date that had orders.
    """
    flags = ["is_holiday", "is_weekend", F.lit(True).alias("_known")]
    joined = _daily_with_calendar(orders_up_to(fact_exact, as_of), [], calendar, flags)
    day_type = (
        F.when(F.col("_known").isNull(), F.lit("not_in_calendar"))
        .when(F.col("is_holiday"), F.lit("holiday"))
        .when(F.col("is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )
    agg = joined.groupBy(day_type.alias("day_type")).agg(
        F.count_distinct("order_date").alias("days"),
        F.sum("orders").alias("orders"),
        F.sum("_revenue").alias("_revenue"),
    )
    return agg.select(
        "day_type",
        "days",
        "orders",
        to_double(F.col("_revenue")).alias("revenue"),
        ratio(F.col("_revenue"), F.col("orders")).alias("aov"),
        (F.col("orders").cast(T.DoubleType()) / F.col("days").cast(T.DoubleType())).alias("orders_per_day"),
    )


def weekday_location_revenue(fact_exact: DataFrame, calendar: DataFrame, as_of: DateLike) -> DataFrame:
    """Per location and day of the week (from the calendar): orders, revenue and AOV up to D."""
    joined = _daily_with_calendar(orders_up_to(fact_exact, as_of), ["restaurant_id"], calendar, ["day_of_week", "day_name"])
    agg = joined.groupBy("restaurant_id", "day_of_week", "day_name").agg(
        F.sum("orders").alias("orders"), F.sum("_revenue").alias("_revenue")
    )
    return agg.select(
        "restaurant_id",
        "day_of_week",
        "day_name",
        "orders",
        to_double(F.col("_revenue")).alias("revenue"),
        ratio(F.col("_revenue"), F.col("orders")).alias("aov"),
    )


def customer_cohorts(fact_exact: DataFrame, as_of: DateLike, active_days: int = 90) -> DataFrame:
    """Customers grouped by the month of their first order, with how many are still active at D.

    Guest orders have no customer and are left out. A customer is active
    with an order dated from D minus ``active_days`` to D.
    """
    d = date_lit(as_of)
    per_customer = (
        orders_up_to(fact_exact, as_of)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_order_revenue").alias("revenue"),
            F.count_if(F.col("order_date") >= F.date_sub(d, active_days)).alias("recent_orders"),
        )
    )
    agg = per_customer.groupBy(F.trunc("first_order_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("recent_orders") > 0).alias("active_customers"),
        F.sum("orders").alias("orders_to_date"),
        F.sum("revenue").alias("_revenue"),
    )
    return agg.select(
        "cohort_month",
        "customers",
        "active_customers",
        "orders_to_date",
        to_double(F.col("_revenue")).alias("revenue_to_date"),
        (F.col("active_customers").cast(T.DoubleType()) / F.col("customers").cast(T.DoubleType())).alias("active_share"),
    )


def weekly_location_trend(fact_exact: DataFrame, calendar: DataFrame, as_of: DateLike) -> DataFrame:
    """Per location and calendar week up to D: orders, revenue, AOV and the change on the week before.

    Weeks start on Monday (the calendar's ``day_of_week`` 1); ``week_of_year``
    is the calendar's week number. ``previous_week_revenue`` is the same
    location's revenue in the week seven days earlier, NULL when it had no
    orders. Orders on dates missing from the calendar form a row with a NULL
    week. The window per location holds one row per week.
    """
    joined = _daily_with_calendar(orders_up_to(fact_exact, as_of), ["restaurant_id"], calendar, ["day_of_week", "week_of_year"])
    week_start = F.date_sub(F.col("order_date"), (F.col("day_of_week") - F.lit(1)).cast(T.IntegerType()))
    weekly = joined.groupBy("restaurant_id", week_start.alias("week_start")).agg(
        F.max("week_of_year").alias("week_of_year"),
        F.sum("orders").alias("orders"),
        F.sum("_revenue").alias("_revenue"),
    )
    week_before = (
        Window.partitionBy("restaurant_id").orderBy(F.unix_date(F.col("week_start"))).rangeBetween(-7, -7)
    )
    # A NULL week has no week before it (a range frame would otherwise match the NULL row itself).
    previous = F.when(F.col("week_start").isNotNull(), F.sum("_revenue").over(week_before))
    return weekly.select(
        "restaurant_id",
        "week_start",
        "week_of_year",
        "orders",
        to_double(F.col("_revenue")).alias("revenue"),
        ratio(F.col("_revenue"), F.col("orders")).alias("aov"),
        to_double(previous).alias("previous_week_revenue"),
        to_double(F.col("_revenue") - previous).alias("revenue_change"),
    )
