"""Promotions, baskets, churn and published reports on small made-up orders, with answers worked out by hand."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlens.operators import baskets, churn, orders, promotions, reports
from orderlens.plans import curate, dashboard
from orderlens.sources.layout import overwrite_folder, raw_folder
from tests.fixtures import AS_OF, edge_tables, item, option


def test_returns_within_thirty_days(spark):
    items, options = edge_tables(
        spark,
        items=[
            item(1, 1, "u1", "r1", "2024-01-01 10:00:00", False, "10.00", 1),
            item(2, 1, "u1", "r1", "2024-01-31 10:00:00", False, "20.00", 1),  # 30 days later: a return
            item(3, 1, "u1", "r1", "2024-03-02 10:00:00", False, "5.00", 1),  # 31 days later: none, and not due
            item(4, 1, "u2", "r1", "2024-02-01 10:00:00", False, "8.00", 1),
            item(5, 1, "u2", "r1", "2024-02-01 18:00:00", False, "9.00", 1),  # the same day: no return
            item(6, 1, None, "r1", "2024-02-01 10:00:00", False, "7.00", 1),
            item(7, 1, None, "r1", "2024-02-02 10:00:00", False, "7.00", 1),
        ],
        options=[
            option(1, 1, "-1.00", 2, "spring"), option(1, 9, "-0.50", 1, "spring"), option(1, 1, "-1.00", 1, None),
            option(2, 1, "-2.00", None, "spring"), option(4, 1, "3.00", 1, "cheese"), option(5, None, "-3.00", 1, "spring"),
            option(6, 1, "-1.00", 1, "spring"),
        ],
    )
    fact = orders.order_fact_exact(items, options)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in promotions.promotion_return_rates(fact, options, AS_OF).collect()}
    assert got == {
        (1, "spring"): (3, 6.5 + 20.0 + 6.0, 3.5, 2, 1, 0.5),
        (1, None): (1, 6.5, 1.0, 1, 1, 1.0),
        (0, None): (4, 5.0 + 11.0 + 9.0 + 7.0, 0.0, 2, 0, 0.0),
    }


def test_pairs_of_items(spark):
    def line(order, number, name, quantity=1):
        return item(order, number, "u1", "r1", "junk", False, "1.00", quantity, name)

    rows = [line(1, 1, "Soup"), line(1, 2, " soup "), line(1, 3, "Éclair"), line(2, 1, "SOUP"), line(2, 2, "Tea"), line(2, 2, "Tea")]
    rows += [line(3, 1, "tea", 0), line(3, 2, "soup"), line(4, 1, " "), line(4, 2, None), line(None, 1, "tea"), line(5, 1, "eclair", None)]
    items, _ = edge_tables(spark, items=rows)
    got = sorted(map(tuple, baskets.menu_item_pairs(items).collect()))
    assert got == [("soup", "tea", 1, 3, 1, 1 / 3, 1.0, 1.0), ("soup", "éclair", 1, 3, 1, 1 / 3, 1.0, 1.0)]
    assert baskets.menu_item_pairs(items.limit(0)).collect() == []


def facts(spark, visits):
    return spark.createDataFrame([(i, u, d) for i, (u, d) in enumerate(visits)], "order_id long, user_id string, order_date date")


def test_churn_is_learned_from_the_past_alone(spark):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    visits = []
    for u in range(400):  # some order weekly until they stop for good
        end = rng.randint(20, 700)
        visits += [(f"u{u}", start + dt.timedelta(day)) for day in range(rng.randint(0, 7), end, rng.choice((5, 7, 9)))]
    as_of = start + dt.timedelta(400)
    df = facts(spark, [*visits, (None, as_of), ("new", as_of + dt.timedelta(5)), ("undated", None)])
    got = {r.user_id: r for r in churn.churn_probability(df, as_of).collect()}
    assert set(got) == {u for u, day in visits if day <= as_of}
    assert all(0 <= r.churn_probability <= 1 for r in got.values())
    back = {u for u, day in visits if as_of < day <= as_of + dt.timedelta(90)}
    share = 1 - len(back) / len(got)
    error = sum((r.churn_probability - (u not in back)) ** 2 for u, r in got.items()) / len(got)
    assert error < 0.75 * share * (1 - share)
    past = churn.churn_probability(df.where(f"order_date <= date'{as_of}'"), as_of).collect()
    assert {r.user_id: pytest.approx(r.churn_probability) for r in past} == {u: r.churn_probability for u, r in got.items()}


def test_churn_after_an_observed_query_in_the_session(spark):
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    days = [AS_OF - dt.timedelta(n) for n in (10, 100, 130, 200)]
    visits = [("stays", d) for d in days] + [("left", d) for d in days[2:]] + [("back", days[0]), ("back", days[3])]
    got = {r.user_id: r.churn_probability for r in churn.churn_probability(facts(spark, visits), AS_OF).collect()}
    assert set(got) == {"stays", "left", "back"}
    assert 0 <= got["stays"] < got["left"] <= 1


@pytest.mark.parametrize("visits, chance", [([], None), ([("u1", AS_OF)], 0.5), ([("u1", AS_OF), ("u1", dt.date(2023, 1, 1))], 0.0)])
def test_churn_without_two_outcomes(spark, visits, chance):
    assert [r.churn_probability for r in churn.churn_probability(facts(spark, visits), AS_OF).collect()] == [chance] * bool(visits)


def test_published_reports_read_one_published_date(spark, scratch):
    day, other = AS_OF.isoformat(), "2024-04-01"
    items, options = edge_tables(spark)
    for date, some in ((day, items), (other, items.limit(3))):
        overwrite_folder(some, os.path.join(scratch, raw_folder("order_items", date)))
        overwrite_folder(options, os.path.join(scratch, raw_folder("order_item_options", date)))
        curate.build_curated(spark, scratch, date)
    rows = dashboard.reports_as_measures(dashboard.published_reports(spark, scratch, AS_OF)).collect()
    fact = orders.order_fact_exact(items, options)
    kpi = reports.kpi_summary(fact).first()
    assert {r.measure: r.value for r in rows if r.report == "kpi_summary"} == {k: float(v) for k, v in kpi.asDict().items()}
    discount = {(r.position, r.label, r.measure): r.value for r in rows if r.report == "discount_effectiveness"}
    for position, row in enumerate(reports.discount_effectiveness(fact).collect(), 1):
        assert discount[position, str(row.has_discount), "revenue"] == row.revenue
    assert {r.report for r in rows} == set(dashboard.REPORT_NAMES)
    assert sum(r.value for r in rows if r.report == "segment_distribution") == 5  # four customers and the guests; one more ordered only after that date
