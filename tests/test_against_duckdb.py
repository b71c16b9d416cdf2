"""Each query against an independently written DuckDB statement over the same tables."""

import math
import os

import duckdb
import pytest

from orderlens.plans import runs
from orderlens.sql_checks import check_sql

D = runs.DEFAULT_AS_OF.isoformat()
FIRST, SECOND = runs.COMPARE_FROM.isoformat(), runs.DEFAULT_AS_OF.isoformat()
B_FIRST, B_LAST = runs.BACKFILL_FROM.isoformat(), runs.DEFAULT_AS_OF.isoformat()
GIVEN = {f"{m[0]}{i + 1}": v for m in ("recency", "frequency", "monetary") for i, v in enumerate(runs.EXAMPLE_CUTOFFS[m])}

CASES = {
    "order_lines_clean": ({}, {}),
    "fact_order_revenue": ({}, {"as_of": D}),
    "orders_outside_as_of": ({}, {"as_of": D}),
    "customer_daily_snapshot": ({}, {"as_of": D}),
    "customer_trailing_window": ({"days": 30}, {"as_of": D, "days": 30}),
    "rfm_cutoffs": ({}, {"as_of": D}),
    "customer_rfm_daily": ({}, {"as_of": D}),
    "rfm_scores_given_cutoffs": ({}, {"as_of": D, **GIVEN}),
    "rfm_members_only": ({}, {"as_of": D}),
    "location_daily_perf": ({}, {"as_of": D}),
    "customer_snapshot_backfill": ({}, {"first": B_FIRST, "last": B_LAST}),
    "rfm_backfill": ({}, {"first": B_FIRST, "last": B_LAST}),
    "location_perf_backfill": ({}, {"first": B_FIRST, "last": B_LAST}),
    "segment_migration": ({}, {"first": FIRST, "second": SECOND}),
    "customer_value_change": ({}, {"first": FIRST, "second": SECOND}),
    "late_line_restatement": ({}, {"first": FIRST, "second": SECOND}),
    "source_table_scan": ({}, {}),
    "quarantine_bad_order_rows": ({}, {}),
    "orphan_option_orders": ({}, {}),
    "unmatched_option_lines": ({}, {}),
    "conflicting_order_attributes": ({}, {}),
    "duplicate_item_lines": ({}, {}),
    "revenue_reconciliation": ({}, {"as_of": D}),
    "kpi_summary": ({}, {}),
    "segment_distribution": ({}, {"as_of": D}),
    "churn_risk_top": ({}, {"as_of": D, "k": 50}),
    "top_locations": ({}, {"as_of": D, "k": 25}),
    "discount_effectiveness": ({}, {}),
    "segment_members": ({}, {"as_of": D, "segment": "VIP"}),
    "top_customers_ltv": ({}, {"as_of": D, "k": 50}),
    "daily_order_kpis": ({}, {}),
    "discount_effectiveness_by_location": ({}, {}),
    "loyalty_order_summary": ({}, {}),
    "rfm_score_counts": ({}, {"as_of": D}),
    "extract_snapshot": ({}, {"extract_date": D}),
    "extract_reconciliation": ({}, {}),
    "partition_row_counts": ({}, {"first": FIRST, "second": SECOND}),
    "raw_schema_check": ({}, {}),
    "order_item_rollup": ({}, {}),
    "order_option_rollup": ({}, {}),
    "customer_lifetime_value": ({}, {"as_of": D}),
    "holiday_order_kpis": ({}, {"as_of": D}),
    "weekday_location_revenue": ({}, {"as_of": D}),
    "customer_cohorts": ({}, {"as_of": D, "active_days": 90}),
    "weekly_location_trend": ({}, {"as_of": D}),
    "promotion_return_rates": ({}, {"as_of": D}),
    "menu_item_pairs": ({}, {}),
}
ALIASES = {
    "daily_refresh": ("curated_row_counts", {"as_of": D}),
    "backfill_curated_range": ("backfill_row_counts", {"first": B_FIRST, "last": B_LAST}),
    "build_curated": ("run_log", {"as_of": D}),
}


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _compare(spark, folder, df, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_items", "order_item_options", "date_dim"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = sorted((_norm(r) for r in result.fetchall()), key=_key)
    got = sorted((_norm(r) for r in df.collect()), key=_key)
    assert df.columns == names
    assert got == expected


@pytest.mark.parametrize("name", sorted(ALIASES))
def test_jobs_match_duckdb(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    check, params = ALIASES[name]
    _compare(spark, folder, getattr(runs, name)(spark, folder), check_sql(check, **params))
