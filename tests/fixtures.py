"""Small order tables built by the tests, with the odd rows that decide the answers.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.schemas import ORDER_ITEM_OPTIONS, ORDER_ITEMS

AS_OF = dt.date(2024, 3, 31)


def item(order_id, line, user, rest, time, loyal, price, qty, name="dish"):
    return (order_id, line, user, rest, time, loyal, None if price is None else Decimal(price), qty, name)


def option(order_id, line, price, qty, name="extra"):
    return (order_id, line, None if price is None else Decimal(price), qty, name)


EDGE_ITEMS = [
    item(1, 1, "u1", "r1", "2024-03-31 23:59:59", True, "10.00", 2),
    item(1, 2, None, "r1", "2024-03-31 23:59:59", False, "5.00", 1),
    item(2, 1, "u1", "r1", "2024-03-01 00:00:00", False, "8.00", 1),
    item(2, 1, "u1", "r1", "2024-03-01 00:00:00", False, "8.00", 1),
    item(3, 1, "u1", "r2", "2024-02-29 12:00:00", False, "12.00", 1),
    item(4, 1, "u2", "r2", "2024-01-01 08:00:00", None, "20.00", 1),
    item(5, 1, "u3", "r2", "2023-12-31 08:00:00", False, None, 1),
    item(6, 1, None, "r1", "2024-03-30 10:00:00", False, "7.00", 1),
    item(7, 1, "u4", "r1", "2024-04-01 00:00:00", True, "9.00", 1),
    item(8, 1, "u4", "r1", "junk", False, "3.00", 1),
    item(9, 1, "u5", "r3", "2024-01-31 09:00:00", True, "4.00", 1),
    item(None, 1, "u1", "r1", "2024-03-15 09:00:00", False, "99.00", 1),
    item(10, None, "u1", "r1", "2024-03-15 09:00:00", False, "99.00", 1),
]

EDGE_OPTIONS = [
    option(1, 1, "1.50", 2),
    option(1, 2, "-2.00", 1),
    option(2, 99, "1.00", 1),
    option(3, 1, "-5.00", 0),
    option(4, None, "-1.00", 1),
    option(9, 1, "-6.00", 1),
    option(77, 1, "2.00", 1),
]


def edge_tables(spark, items=None, options=None):
    return (
        spark.createDataFrame(EDGE_ITEMS if items is None else items, ORDER_ITEMS),
        spark.createDataFrame(EDGE_OPTIONS if options is None else options, ORDER_ITEM_OPTIONS),
    )
