"""The order fact and customer snapshot against plain-Python versions on random odd tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.operators import customers, orders
from orderlens.schemas import ORDER_ITEM_OPTIONS, ORDER_ITEMS

AS_OF = dt.date(2024, 3, 31)
# Made-up values for the test: a few customers, locations and times, including unreadable ones.
TIMES = [
    "2024-03-31 23:59:59", "2024-03-01T00:00:00", "2024-01-01 08:00:00", "2023-12-31 08:00:00",
    "2024-04-01 00:00:00", "2024-03-31T22:30:00-05:00", "2024-03-30T10:00:00.25Z", "junk", "", None,
]
UTC_DATES = {
    "2024-03-31 23:59:59": dt.date(2024, 3, 31), "2024-03-01T00:00:00": dt.date(2024, 3, 1),
    "2024-01-01 08:00:00": dt.date(2024, 1, 1), "2023-12-31 08:00:00": dt.date(2023, 12, 31),
    "2024-04-01 00:00:00": dt.date(2024, 4, 1), "2024-03-31T22:30:00-05:00": dt.date(2024, 4, 1),
    "2024-03-30T10:00:00.25Z": dt.date(2024, 3, 30),
}
def maybe(strategy):
    return st.one_of(st.none(), strategy)


item_rows = st.lists(
    st.tuples(
        maybe(st.integers(1, 6)), maybe(st.integers(1, 3)), maybe(st.sampled_from(["u1", "u2", "u3 ", ""])),
        maybe(st.sampled_from(["r1", "R1", "r2"])), st.sampled_from(TIMES), maybe(st.booleans()),
        maybe(st.sampled_from(["0.00", "1.25", "10.00", "3.10"])), maybe(st.integers(-1, 3)), st.just("dish"),
    ),
    max_size=25,
)
option_rows = st.lists(
    st.tuples(
        maybe(st.integers(1, 8)), maybe(st.integers(1, 4)), maybe(st.sampled_from(["-2.00", "0.50", "1.00", "-0.10"])),
        maybe(st.integers(0, 2)), st.just("extra"),
    ),
    max_size=15,
)


def expected_fact(items, options):
    lines = [r for r in items if r[0] is not None and r[1] is not None]
    opts = [r for r in options if r[0] is not None and r[1] is not None]
    out = {}
    for oid in {r[0] for r in lines}:
        mine = [r for r in lines if r[0] == oid]
        users = [r[2] for r in mine if r[2] is not None]
        rests = [r[3] for r in mine if r[3] is not None]
        dates = [UTC_DATES[r[4]] for r in mine if r[4] in UTC_DATES]
        loyal = [int(r[5]) for r in mine if r[5] is not None]
        gross = sum((Decimal(r[6]) * r[7] for r in mine if r[6] is not None and r[7] is not None), Decimal(0))
        o = [r for r in opts if r[0] == oid]
        option = sum((Decimal(r[2]) * r[3] for r in o if r[2] is not None and r[3] is not None), Decimal(0))
        discount = int(any(r[2] is not None and Decimal(r[2]) < 0 for r in o))
        out[oid] = (
            min(users) if users else None, min(rests) if rests else None, min(dates) if dates else None,
            max(loyal) if loyal else None, float(gross), len({r[1] for r in mine}), float(option), discount,
            float(gross + option),
        )
    return out


def to_frames(spark, items, options):
    typed_items = [(*r[:6], None if r[6] is None else Decimal(r[6]), *r[7:]) for r in items]
    typed_options = [(r[0], r[1], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in options]
    return spark.createDataFrame(typed_items, ORDER_ITEMS), spark.createDataFrame(typed_options, ORDER_ITEM_OPTIONS)


@settings(max_examples=25, deadline=None)
@given(items=item_rows, options=option_rows)
def test_fact_matches_plain_python(spark, items, options):
    items_df, options_df = to_frames(spark, items, options)
    got = {
        r.order_id: (
            r.user_id, r.restaurant_id, r.order_date, r.order_loyalty_flag, r.gross_item_revenue,
            r.lineitems_count, r.option_revenue, r.has_discount, r.net_order_revenue,
        )
        for r in orders.fact_order_revenue(items_df, options_df, AS_OF).collect()
    }
    assert got == expected_fact(items, options)


@settings(max_examples=20, deadline=None)
@given(items=item_rows, options=option_rows)
def test_snapshot_matches_plain_python(spark, items, options):
    fact = expected_fact(items, options)
    expected = {}
    for user in {v[0] for v in fact.values() if v[2] is not None and v[2] <= AS_OF}:
        mine = [v for v in fact.values() if v[0] == user and v[2] is not None and v[2] <= AS_OF]
        last = max(v[2] for v in mine)
        windows = []
        for n in (30, 60, 90):
            inside = [v for v in mine if user is not None and v[2] >= AS_OF - dt.timedelta(days=n)]
            windows += [round(sum(v[8] for v in inside), 2), len(inside)]
        loyal = sum(1 for v in mine if v[3] == 1)
        expected[user] = (round(sum(v[8] for v in mine), 2), len(mine), last, loyal, (AS_OF - last).days, *windows, int(loyal > 0))
    items_df, options_df = to_frames(spark, items, options)
    snap = customers.customer_daily_snapshot(orders.order_fact_exact(items_df, options_df), AS_OF).collect()
    got = {
        r.user_id: (
            r.ltv_to_date, r.orders_to_date, r.last_order_date, r.loyal_orders_to_date, r.days_since_last_order,
            r.spend_last_30d, r.orders_last_30d, r.spend_last_60d, r.orders_last_60d, r.spend_last_90d,
            r.orders_last_90d, r.loyalty_flag,
        )
        for r in snap
    }
    assert got == expected
