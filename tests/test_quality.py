"""Data-quality views on the small edge-case tables, expected values worked out by hand."""

from orderlens.operators import quality
from tests.fixtures import edge_tables


def test_quality_views(spark):
    items, options = edge_tables(spark)
    reasons = sorted(((r.order_id, r.lineitem_id, r.reason) for r in quality.quarantine_bad_order_rows(items).collect()), key=str)
    assert reasons == sorted([(None, 1, "missing_order_id"), (10, None, "missing_lineitem_id"), (8, 1, "bad_time")], key=str)

    orphans = [tuple(r) for r in quality.orphan_option_orders(items, options).collect()]
    assert orphans == [(77, 1, 2.0, 0)]

    unmatched = [tuple(r) for r in quality.unmatched_option_lines(items, options).collect()]
    assert unmatched == [(2, 99, 1, 1.0)]

    duplicates = [tuple(r) for r in quality.duplicate_item_lines(items).collect()]
    assert duplicates == [(2, 1, 2, 1, 16.0)]

    # Order 1 has lines with u1 and with no customer: not a conflict.
    assert quality.conflicting_order_attributes(items).count() == 0


def test_conflicts_count_distinct_values_as_stored(spark):
    from tests.fixtures import item

    items, _ = edge_tables(
        spark,
        items=[
            item(1, 1, "u2", "r1", "2024-03-01 10:00:00", False, "1.00", 1),
            item(1, 2, "u1", "r1 ", "2024-03-01 10:00:00", False, "1.00", 1),
            item(1, 3, "u1", "R1", "2024-03-01 10:00:00", False, "1.00", 1),
            item(2, 1, "u3", "r2", "2024-03-01 10:00:00", False, "1.00", 1),
        ],
        options=[],
    )
    rows = [tuple(r) for r in quality.conflicting_order_attributes(items).collect()]
    assert rows == [(1, 2, 3, "u1", "R1")]
