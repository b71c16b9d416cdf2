"""Which menu items are ordered together.

Item names are compared in lower case without surrounding white space, as
tills differ in both. An order holds each of its items once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import drop_missing_keys
from orderlens.session import materialize

_WHITE_SPACE = " \t\n\v\f\r\u00a0"


def ordered_items(items: DataFrame) -> DataFrame:
    """(order_id, item): every item that an order holds at least one unit of, once."""
    sold = drop_missing_keys(items).where(F.col("item_quantity") >= 1)
    item = F.lower(F.btrim("item_name", F.lit(_WHITE_SPACE)))
    return sold.select("order_id", item.alias("item")).where(F.col("item") != "").distinct()


def menu_item_pairs(items: DataFrame) -> DataFrame:
    """Pairs of items in the same orders, and how much more often than chance they meet.

    The first item of a pair comes first by code point. Orders of any date
    count. A pair is formed where the order's items lie and counted there
    before the shuffle, so neither a popular item nor its partners gather in
    one task; a very large order is split by Spark's skew join.
    """
    held = materialize(ordered_items(items))
    baskets = held.select("order_id").distinct().count()
    orders = held.groupBy("item").agg(F.count("*").alias("orders"))

    a, b = (held.select("order_id", F.col("item").alias(f"item_{x}")) for x in "ab")
    pairs = a.join(b.hint("merge"), "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(orders.select(F.col("item").alias(f"item_{x}"), F.col("orders").alias(f"orders_{x}")), f"item_{x}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "item_a",
        "item_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("orders_together") / F.col("orders_b")).alias("confidence_ba"),
        (F.col("orders_together").cast("double") * baskets / chance).alias("lift"),
    )
