"""Money arithmetic.

Amounts are multiplied and summed as decimals and turned into doubles only
when published, so a total is the same whatever order the rows arrive in
and whichever engine recomputes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import MONEY, SUM_MONEY


def line_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity as an exact decimal; NULL if either is NULL."""
    return (price.cast(MONEY) * quantity.cast(T.DecimalType(18, 0))).cast(SUM_MONEY)


def to_double(amount: Column) -> Column:
    """Publish an exact amount as a double."""
    return amount.cast(T.DoubleType())


def ratio(total: Column, count: Column) -> Column:
    """A per-order average: the exact total as a double divided by the count; NULL for no orders."""
    return F.when(count > 0, total.cast(T.DoubleType()) / count.cast(T.DoubleType()))
