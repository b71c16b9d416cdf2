"""How promotions sell, and whether the customers who used them come back.

A promotion is the label of a discount: an option with a negative price, of
an order in the fact. Orders are counted up to the as-of date D.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount, to_double
from orderlens.operators.orders import DateLike, date_lit, drop_missing_keys, orders_up_to
from orderlens.schemas import SUM_MONEY

RETURN_DAYS = 30


def promotion_return_rates(fact_exact: DataFrame, options: DataFrame, as_of: DateLike, days: int = RETURN_DAYS) -> DataFrame:
    """Per promotion: orders, revenue, discount given, and the share of orders followed by another within ``days``.

    Discounts without a label form one promotion, and orders without any
    discount one row of their own. An order counts once under each of its
    promotions. It is due if its customer is known and had ``days`` to come
    back by D; an order on the same day is no return.
    """
    d = date_lit(as_of)
    zero = F.lit(0).cast(SUM_MONEY)
    discounts = drop_missing_keys(options).where(F.col("option_price") < 0)
    amount = F.coalesce(-line_amount(F.col("option_price"), F.col("option_quantity")), zero)
    discounts = discounts.groupBy("order_id", F.col("option_name").alias("promotion")).agg(F.sum(amount).alias("given"), F.lit(1).alias("has_discount"))

    orders = orders_up_to(fact_exact, as_of).select("order_id", "user_id", "order_date", "net_order_revenue")
    # Summed per customer and day first, so that guest orders, which name no customer, shrink to a few rows a day.
    daily = (
        orders.join(discounts, "order_id", "left")
        .groupBy("user_id", "order_date", F.coalesce("has_discount", F.lit(0)).alias("has_discount"), "promotion")
        .agg(F.count("*").alias("orders"), F.sum("net_order_revenue").alias("revenue"), F.sum(F.coalesce("given", zero)).alias("given"))
    )
    next_days = Window.partitionBy("user_id").orderBy(F.unix_date("order_date")).rangeBetween(1, days)
    is_due = F.col("user_id").isNotNull() & (F.col("order_date") <= F.date_sub(d, days))
    daily = daily.withColumn("due", F.when(is_due, F.col("orders")).otherwise(0))
    daily = daily.withColumn("returned", F.when(F.count("*").over(next_days) > 0, F.col("due")).otherwise(0))
    totals = daily.groupBy("has_discount", "promotion").agg(*(F.sum(c).alias(c) for c in ("orders", "revenue", "given", "due", "returned")))
    return totals.select(
        "has_discount",
        "promotion",
        "orders",
        to_double(F.col("revenue")).alias("revenue"),
        to_double(F.col("given")).alias("discount_given"),
        F.col("due").alias("due_orders"),
        F.col("returned").alias("returned_orders"),
        F.try_divide("returned", "due").alias("return_rate"),
    )
