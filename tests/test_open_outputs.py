"""Queries whose output is bounded rather than fixed: approximate RFM, reports, SQL, schema check."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.plans import runs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rank_ok(ordered, value, p):
    n = len(ordered)
    lo_pos, hi_pos = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(positions) and positions[0] <= hi_pos and positions[-1] >= lo_pos


def test_approx_rfm_follows_rules_for_bounded_cutoffs(spark, folder):
    exact = {r.user_id: r for r in runs.customer_rfm_daily(spark, folder).collect()}
    approx = runs.customer_rfm_daily_approx(spark, folder).collect()
    cutoffs = runs.rfm_cutoffs_approx(spark, folder).collect()
    assert len(cutoffs) == 12 and len(approx) == len(exact)
    columns = {"recency": "recency_days", "frequency": "frequency_90d", "monetary": "monetary_90d"}
    for metric, column in columns.items():
        ordered = sorted(float(getattr(r, column)) for r in approx)
        cuts = sorted((r.p, r.cutoff) for r in cutoffs if r.metric == metric)
        assert all(_rank_ok(ordered, c, p) for p, c in cuts)
        assert [c for _, c in cuts] == sorted(c for _, c in cuts)
    for r in approx:
        e = exact[r.user_id]
        assert (r.recency_days, r.frequency_90d, r.monetary_90d, r.loyalty_flag) == (
            e.recency_days, e.frequency_90d, e.monetary_90d, e.loyalty_flag,
        )
    # Equal values get equal scores; larger frequency or spend never a lower score.
    for score, column, sign in (("f_score", "frequency_90d", 1), ("m_score", "monetary_90d", 1), ("r_score", "recency_days", -1)):
        pairs = sorted((sign * getattr(r, column), getattr(r, score)) for r in approx)
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    dist = runs.segment_distribution_approx(spark, folder).collect()
    assert sum(r.customers for r in dist) == len(approx)


def test_dashboard_rows_equal_the_reports(spark, folder):
    rows = runs.dashboard_reports(spark, folder).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(json.loads(r.row_json))
    assert by_report["kpi_summary"][0]["orders"] == runs.kpi_summary(spark, folder).first().orders
    churn = [x["user_id"] for x in by_report["churn_risk_top"]]
    assert sorted(churn) == sorted(r.user_id for r in runs.churn_risk_top(spark, folder).collect())
    assert len(by_report["top_locations"]) == runs.top_locations(spark, folder).count()
    assert {x["segment"]: x["customers"] for x in by_report["segment_distribution"]} == {
        r.segment: r.customers for r in runs.segment_distribution(spark, folder).collect()
    }


def test_curated_sql_binds_parameters(spark, folder):
    got = [tuple(r) for r in runs.curated_sql(spark, folder).collect()]
    snapshot = runs.customer_daily_snapshot(spark, folder).collect()
    lapsed = [r for r in snapshot if r.ltv_to_date >= 100 and r.days_since_last_order >= 60]
    assert got and sorted(got, key=str) == sorted(((r.user_id, r.ltv_to_date, r.last_order_date) for r in lapsed), key=str)


def test_schema_check_flags_changed_types(spark, folder):
    ok = runs.raw_schema_check(spark, folder).collect()
    assert all(r.ok for r in ok)
    items = spark.read.parquet(f"{folder}/order_items.parquet").withColumn("item_price", F.col("item_price").cast("double"))
    options = spark.read.parquet(f"{folder}/order_item_options.parquet").drop("option_quantity")
    rows = {(r.table_name, r.column_name): r for r in quality.raw_schema_check(spark, {"order_items": items, "order_item_options": options}).collect()}
    assert rows[("order_items", "item_price")].ok is False
    assert rows[("order_items", "item_price")].found_type == "double"
    assert rows[("order_item_options", "option_quantity")].found_type is None
    assert rows[("order_items", "item_name")].expected_type is None and rows[("order_items", "item_name")].ok
    assert rows[("date_dim", "date_key")].ok is False
    assert rows[("order_items", "creation_time_utc")].expected_type == "string or timestamp or timestamp_ntz"
