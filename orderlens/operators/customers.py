"""Customer value snapshots.

A snapshot at as-of date D covers orders dated on or before D. Per
customer: lifetime net spend and orders, last order date, loyalty orders,
days since the last order, and net spend and order counts over trailing
windows of N+1 dates ending at D (N = 30, 60, 90 by default).

Guest orders (NULL ``user_id``) form one pseudo-customer with lifetime
figures but zero window figures. Customer ids are compared as stored.

For one date the snapshot is a single conditional aggregation. For many
dates (backfills, comparisons between dates) each customer's orders are
first rolled up per day, and cumulative and trailing sums come from range
windows over those daily rows per customer, so the work per customer grows
with the number of days, never with the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import to_double
from orderlens.operators.dates import dates_from, normalize_dates
from orderlens.operators.orders import DateLike, date_lit, orders_up_to
from orderlens.schemas import SUM_MONEY

DEFAULT_WINDOWS = (30, 60, 90)
def _zero_money():
    return F.lit(0).cast(SUM_MONEY)


def _window_names(n: int) -> tuple[str, str]:
    return f"spend_last_{n}d", f"orders_last_{n}d"


def customer_snapshot_exact(
    fact_exact: DataFrame, as_of: DateLike, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Snapshot at one date with exact money columns (see module notes)."""
    d = date_lit(as_of)
    snap = orders_up_to(fact_exact, as_of).groupBy("user_id").agg(*_snapshot_sums(d, windows))
    return _finish_snapshot(snap, windows, d)


def _snapshot_sums(d: Column, windows: Sequence[int]) -> list[Column]:
    """What a snapshot at date ``d`` sums up of a customer's orders, later orders left out."""
    dated = F.col("order_date") <= d
    sums = [
        F.sum(F.when(dated, F.col("net_order_revenue"))).alias("ltv_to_date"),
        F.count_if(dated).alias("orders_to_date"),
        F.max(F.when(dated, F.col("order_date"))).alias("last_order_date"),
        F.count_if(dated & (F.col("order_loyalty_flag") == 1)).alias("loyal_orders_to_date"),
    ]
    for n in windows:
        spend, orders = _window_names(n)
        inside = F.col("user_id").isNotNull() & dated & (F.col("order_date") >= F.date_sub(d, n))
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("net_order_revenue"))), _zero_money()).alias(spend))
        sums.append(F.count_if(inside).alias(orders))
    return sums


def customer_snapshots_side_by_side(
    fact_exact: DataFrame, dates: Iterable[DateLike], windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Exact customer snapshots at two or three as-of dates, from one aggregation per customer.

    Every date adds its own sums to that aggregation. For long ranges of
    dates use :func:`customer_snapshots_exact`, whose width stays the same.
    """
    days = normalize_dates(dates)
    at_dates = [F.struct(*_snapshot_sums(date_lit(d), windows), date_lit(d).alias("as_of_date")) for d in days]
    customers = orders_up_to(fact_exact, days[-1]).groupBy("user_id").agg(F.array(*at_dates).alias("at_dates"))
    snaps = customers.select("user_id", F.inline("at_dates")).where(F.col("orders_to_date") > 0)
    return _finish_snapshot(snaps, windows, F.col("as_of_date"))


def _finish_snapshot(snap: DataFrame, windows: Sequence[int], as_of_col) -> DataFrame:
    cols = [
        "user_id",
        "ltv_to_date",
        "orders_to_date",
        "last_order_date",
        "loyal_orders_to_date",
        F.datediff(as_of_col, F.col("last_order_date")).alias("days_since_last_order"),
    ]
    for n in windows:
        cols.extend(_window_names(n))
    cols.append(F.when(F.col("loyal_orders_to_date") > 0, F.lit(1)).otherwise(F.lit(0)).alias("loyalty_flag"))
    cols.append(as_of_col.alias("as_of_date"))
    return snap.select(*cols)


def publish_snapshot(snapshot_exact: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Money columns as doubles, in the published column order."""
    money = ["ltv_to_date"] + [_window_names(n)[0] for n in windows]
    return snapshot_exact.withColumns({c: to_double(F.col(c)) for c in money})


def customer_daily_snapshot(
    fact_exact: DataFrame, as_of: DateLike, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """The published customer snapshot at one as-of date."""
    return publish_snapshot(customer_snapshot_exact(fact_exact, as_of, windows), windows)


def customer_lifetime_value(fact_exact: DataFrame, as_of: DateLike) -> DataFrame:
    """Per customer, over orders dated on or before D: net spend, orders, last order and loyalty orders."""
    return (
        orders_up_to(fact_exact, as_of)
        .groupBy("user_id")
        .agg(
            F.sum("net_order_revenue").alias("ltv"),
            F.count(F.lit(1)).alias("orders_to_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_if(F.col("order_loyalty_flag") == 1).alias("loyal_orders_to_date"),
        )
        .select(
            "user_id",
            to_double(F.col("ltv")).alias("ltv_to_date"),
            "orders_to_date",
            "last_order_date",
            "loyal_orders_to_date",
            date_lit(as_of).alias("as_of_date"),
        )
    )


def customer_trailing_window(fact_exact: DataFrame, as_of: DateLike, days: int) -> DataFrame:
    """Per customer, net spend and orders dated from D minus ``days`` to D, both included.

    Unlike the snapshot's window columns this keeps guest orders as their own
    row, and customers without an order in the window have no row.
    """
    if days < 0:
        raise ValueError("window length must be >= 0 days")
    d = date_lit(as_of)
    return (
        fact_exact.where(F.col("order_date").between(F.date_sub(d, days), d))
        .groupBy("user_id")
        .agg(F.sum("net_order_revenue").alias("spend"), F.count(F.lit(1)).alias("orders"))
        .select(
            "user_id",
            F.lit(days).cast(T.IntegerType()).alias("window_days"),
            to_double(F.col("spend")).alias("spend"),
            "orders",
        )
    )


def daily_rollup(fact_exact: DataFrame, key: str, up_to: DateLike, measures: dict) -> DataFrame:
    """Per key and order date: the given aggregate measures over dated orders up to a date."""
    return (
        orders_up_to(fact_exact, up_to)
        .groupBy(key, "order_date")
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )


def cumulative_series(
    daily: DataFrame,
    key: str,
    dates: list,
    lifetime: dict,
    trailing: dict | None = None,
) -> DataFrame:
    """Evaluate cumulative and trailing sums of daily rows at every as-of date.

    ``daily`` has one row per (key, order_date) with summable measures.
    ``lifetime`` maps output name to (aggregate function, daily column) over
    all days up to D; ``trailing`` maps output name to (aggregate function,
    daily column, days) over days from D minus ``days`` to D. A key gets a row
    at D when it has a daily row on or before D. The output has ``key``,
    ``as_of_date``, ``last_order_date`` and the requested columns.
    """
    trailing = trailing or {}
    by_key = Window.partitionBy(key)
    marks = daily.withColumn("_first", F.min("order_date").over(by_key))
    measure_cols = sorted({c for _, c in lifetime.values()} | {c for _, c, _ in trailing.values()})
    activity = F.array(
        F.struct(
            F.col("order_date").alias("_day"),
            F.lit(False).alias("_is_point"),
            *[F.col(c).alias(c) for c in measure_cols],
        )
    )
    points = F.transform(
        F.when(F.col("order_date") == F.col("_first"), dates_from(F.col("_first"), dates)).otherwise(
            F.array().cast("array<date>")
        ),
        lambda d: F.struct(
            d.alias("_day"),
            F.lit(True).alias("_is_point"),
            *[F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in measure_cols],
        ),
    )
    rows = marks.select(key, F.explode(F.concat(activity, points)).alias("_r")).select(key, "_r.*")
    day_num = F.unix_date(F.col("_day"))
    ordered = Window.partitionBy(key).orderBy(day_num)
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.col(key),
        F.col("_day").alias("as_of_date"),
        F.col("_is_point"),
        F.max(F.when(~F.col("_is_point"), F.col("_day"))).over(upto).alias("last_order_date"),
    ]
    for name, (fn, col) in lifetime.items():
        cols.append(fn(col).over(upto).alias(name))
    for name, (fn, col, days) in trailing.items():
        cols.append(fn(col).over(ordered.rangeBetween(-days, Window.currentRow)).alias(name))
    return rows.select(*cols).where(F.col("_is_point")).drop("_is_point")


def customer_snapshots_exact(
    fact_exact: DataFrame, dates: Iterable[DateLike], windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Customer snapshots at every given as-of date, in one pass over the fact."""
    days = normalize_dates(dates)
    daily = daily_rollup(
        fact_exact,
        "user_id",
        days[-1],
        {
            "spend": F.sum("net_order_revenue"),
            "orders": F.count(F.lit(1)),
            "loyal": F.count_if(F.col("order_loyalty_flag") == 1),
        },
    )
    lifetime = {
        "ltv_to_date": (F.sum, "spend"),
        "orders_to_date": (F.sum, "orders"),
        "loyal_orders_to_date": (F.sum, "loyal"),
    }
    trailing = {}
    for n in windows:
        spend, orders = _window_names(n)
        trailing[spend] = (F.sum, "spend", n)
        trailing[orders] = (F.sum, "orders", n)
    series = cumulative_series(daily, "user_id", days, lifetime, trailing)
    member = F.col("user_id").isNotNull()
    window_cols = {}
    for n in windows:
        spend, orders = _window_names(n)
        window_cols[spend] = F.when(member, F.coalesce(F.col(spend), _zero_money())).otherwise(_zero_money())
        window_cols[orders] = F.when(member, F.coalesce(F.col(orders), F.lit(0).cast(T.LongType()))).otherwise(
            F.lit(0).cast(T.LongType())
        )
    series = series.withColumns(window_cols)
    return _finish_snapshot(series, windows, F.col("as_of_date"))


def customer_snapshot_backfill(
    fact_exact: DataFrame, dates: Iterable[DateLike], windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Published customer snapshots for every as-of date given."""
    return publish_snapshot(customer_snapshots_exact(fact_exact, dates, windows), windows)
