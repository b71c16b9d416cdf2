"""The small edge-case tables: every expected value is worked out by hand."""

import datetime as dt

import pytest

from orderlens.operators import customers, orders, reports, rfm
from tests.fixtures import AS_OF, edge_tables, item

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    items, options = edge_tables(spark)
    return items, options, orders.order_fact_exact(items, options)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_fact(edge):
    items, options, _ = edge
    fact = by_key(orders.fact_order_revenue(items, options, AS_OF).collect(), "order_id")
    assert sorted(fact) == list(range(1, 10))
    expected = {
        1: ("u1", "r1", D(2024, 3, 31), 1, 25.0, 2, 1.0, 1, 26.0),
        2: ("u1", "r1", D(2024, 3, 1), 0, 16.0, 1, 1.0, 0, 17.0),
        3: ("u1", "r2", D(2024, 2, 29), 0, 12.0, 1, 0.0, 1, 12.0),
        4: ("u2", "r2", D(2024, 1, 1), None, 20.0, 1, 0.0, 0, 20.0),
        5: ("u3", "r2", D(2023, 12, 31), 0, 0.0, 1, 0.0, 0, 0.0),
        6: (None, "r1", D(2024, 3, 30), 0, 7.0, 1, 0.0, 0, 7.0),
        7: ("u4", "r1", D(2024, 4, 1), 1, 9.0, 1, 0.0, 0, 9.0),
        8: ("u4", "r1", None, 0, 3.0, 1, 0.0, 0, 3.0),
        9: ("u5", "r3", D(2024, 1, 31), 1, 4.0, 1, -6.0, 1, -2.0),
    }
    for oid, exp in expected.items():
        r = fact[oid]
        got = (
            r.user_id, r.restaurant_id, r.order_date, r.order_loyalty_flag, r.gross_item_revenue,
            r.lineitems_count, r.option_revenue, r.has_discount, r.net_order_revenue,
        )
        assert got == exp, oid
        assert r.as_of_date == AS_OF


def test_customers(edge):
    _, _, fact = edge
    snap = by_key(customers.customer_daily_snapshot(fact, AS_OF).collect(), "user_id")
    assert set(snap) == {"u1", "u2", "u3", "u5", None}
    u1 = snap["u1"]
    assert (u1.ltv_to_date, u1.orders_to_date, u1.loyal_orders_to_date, u1.days_since_last_order) == (55.0, 3, 1, 0)
    assert (u1.spend_last_30d, u1.orders_last_30d, u1.spend_last_60d, u1.orders_last_60d) == (43.0, 2, 55.0, 3)
    assert (snap["u2"].spend_last_60d, snap["u2"].spend_last_90d, snap["u2"].orders_last_90d) == (0.0, 20.0, 1)
    assert (snap["u3"].days_since_last_order, snap["u3"].orders_last_90d) == (91, 0)
    assert (snap["u5"].spend_last_60d, snap["u5"].ltv_to_date) == (-2.0, -2.0)
    guest = snap[None]
    assert (guest.ltv_to_date, guest.orders_to_date, guest.days_since_last_order) == (7.0, 1, 1)
    assert (guest.spend_last_30d, guest.orders_last_30d, guest.orders_last_90d) == (0.0, 0, 0)
    assert snap["u1"].loyalty_flag == 1 and snap["u2"].loyalty_flag == 0


def test_rfm(edge):
    _, _, fact = edge
    cut = {(r.metric, r.p): r.cutoff for r in rfm.rfm_cutoffs(fact, AS_OF).collect()}
    assert [cut[("recency", p)] for p in rfm.PROBABILITIES] == [0, 1, 60, 90]
    assert [cut[("frequency", p)] for p in rfm.PROBABILITIES] == [0, 0, 1, 1]
    assert [cut[("monetary", p)] for p in rfm.PROBABILITIES] == [-2, 0, 0, 20]
    scored = by_key(rfm.customer_rfm_daily(fact, AS_OF).collect(), "user_id")
    expected = {
        "u1": (5, 5, 5, "VIP"),
        "u2": (2, 3, 4, "Regular"),
        "u3": (1, 1, 2, "Churn_Risk"),
        "u5": (3, 3, 1, "Regular"),
        None: (4, 1, 2, "New_or_Returning"),
    }
    for user, exp in expected.items():
        r = scored[user]
        assert (r.r_score, r.f_score, r.m_score, r.segment) == exp, user


def test_reports(edge):
    _, _, fact = edge
    kpi = reports.kpi_summary(fact).collect()
    assert [(r.orders, r.revenue) for r in kpi] == [(9, 92.0)]
    disc = reports.discount_effectiveness(fact).collect()
    assert [(r.has_discount, r.orders, r.revenue) for r in disc] == [(1, 3, 36.0), (0, 6, 56.0)]
    outside = {r.order_id: r.reason for r in orders.orders_outside_as_of(fact, AS_OF).collect()}
    assert outside == {7: "after_as_of", 8: "undated"}


def test_empty_fact_kpi(spark):
    items, options = edge_tables(spark, items=[], options=[])
    kpi = reports.kpi_summary(orders.order_fact_exact(items, options)).collect()
    assert [(r.orders, r.revenue, r.aov) for r in kpi] == [(0, None, None)]


def test_weekly_trend_compares_with_the_calendar_week_before(spark):
    from orderlens.operators import calendar

    items, options = edge_tables(
        spark,
        items=[
            item(1, 1, "a", "r1", "2024-03-04 10:00:00", False, "10.00", 1),  # Monday, week 10
            item(2, 1, "a", "r1", "2024-03-17 10:00:00", False, "4.00", 1),  # Sunday, week 11
            item(3, 1, "a", "r1", "2024-03-25 10:00:00", False, "6.00", 1),  # Monday, week 13 (12 empty)
            item(4, 1, "a", "r1", "2030-01-01 10:00:00", False, "1.00", 1),  # not in the calendar
        ],
        options=[],
    )
    days = [D(2024, 3, 4) + dt.timedelta(days=i) for i in range(28)]
    cal = spark.createDataFrame(
        [(d, d.isoweekday(), d.isocalendar()[1]) for d in days], "date_key date, day_of_week int, week_of_year int"
    )
    fact = orders.order_fact_exact(items, options)
    rows = {r.week_start: r for r in calendar.weekly_location_trend(fact, cal, D(2030, 12, 31)).collect()}
    assert rows[D(2024, 3, 4)].previous_week_revenue is None
    assert (rows[D(2024, 3, 11)].previous_week_revenue, rows[D(2024, 3, 11)].revenue_change) == (10.0, -6.0)
    assert rows[D(2024, 3, 25)].previous_week_revenue is None
    assert rows[None].orders == 1 and rows[None].previous_week_revenue is None


def test_fact_does_not_depend_on_the_session_time_zone(spark, edge):
    items, options, _ = edge
    utc = sorted((tuple(r) for r in orders.fact_order_revenue(items, options, AS_OF).collect()), key=str)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = sorted((tuple(r) for r in orders.fact_order_revenue(items, options, AS_OF).collect()), key=str)
        fact = orders.order_fact_exact(items, options)
        snap_other = sorted((tuple(r) for r in customers.customer_daily_snapshot(fact, AS_OF).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    fact = orders.order_fact_exact(items, options)
    snap_utc = sorted((tuple(r) for r in customers.customer_daily_snapshot(fact, AS_OF).collect()), key=str)
    assert other == utc
    assert snap_other == snap_utc
