"""The order fact brought forward from an earlier extract."""

import datetime as dt

import pytest

from orderlens.operators.orders import fact_order_revenue, order_fact_exact
from orderlens.plans import curate, incremental
from orderlens.sources.layout import join, overwrite_folder, raw_folder
from tests.fixtures import EDGE_ITEMS, EDGE_OPTIONS, edge_tables, item, option

FIRST, SECOND = dt.date(2024, 3, 30), dt.date(2024, 3, 31)

#: Made up: order 2 has one of its two equal rows, order 3 other values in swapped NULL columns, order 9 another option,
#: order 1 no line 2, order 50 vanishes, order 4 only gains an option that has no line, and order 7 is not there yet.
EARLIER_ITEMS = [
    *(r for i, r in enumerate(EDGE_ITEMS) if i not in (1, 3) and r[0] not in (3, 7)),
    item(3, 1, "r2", None, "2024-02-29 12:00:00", False, "12.00", 1),
    item(50, 1, "u1", "r1", "2024-03-01 00:00:00", False, "8.00", 1),
]
EARLIER_OPTIONS = [*(r for r in EDGE_OPTIONS if r[0] not in (4, 9)), option(9, 1, "-7.00", 1), option(50, 1, "1.00", 1)]
EXPECTED = {1: "changed", 2: "changed", 3: "changed", 4: "unchanged", 5: "unchanged", 6: "unchanged", 7: "new", 8: "unchanged", 9: "changed"}


def write_extract(root, day, items, options):
    for name, rows in (("order_items", items), ("order_item_options", options)):
        overwrite_folder(rows, join(root, raw_folder(name, day.isoformat())))


def test_changes_are_told_apart(spark):
    changes = incremental.order_changes(edge_tables(spark, EARLIER_ITEMS, EARLIER_OPTIONS), edge_tables(spark))
    assert {r.order_id: r.change for r in changes.collect()} == EXPECTED | {50: "vanished"}


@pytest.mark.parametrize("now_empty", [False, True])
def test_the_fact_brought_forward_equals_a_full_build(spark, scratch, now_empty):
    before = edge_tables(spark, EARLIER_ITEMS, EARLIER_OPTIONS)
    after = edge_tables(spark, [], []) if now_empty else edge_tables(spark)
    write_extract(scratch, FIRST, *before)
    write_extract(scratch, SECOND, *after)
    curate.publish_fact_partition(order_fact_exact(*before), scratch, FIRST)
    got = incremental.advance_order_fact(spark, scratch, FIRST, SECOND)
    want = fact_order_revenue(*after, SECOND)
    assert {r.order_id: r.change for r in got.collect()} == ({} if now_empty else EXPECTED)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_extracts_must_be_in_order(spark, scratch):
    with pytest.raises(ValueError):
        incremental.advance_order_fact(spark, scratch, SECOND, FIRST)
