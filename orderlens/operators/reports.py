"""Reports over the curated datasets: headline figures, segment sizes, top lists.

The headline and discount reports read the whole order fact of an as-of
date with no date cut, so undated orders and orders after D count there but
not in customer and location figures. Top-k lists break ties by id,
ascending, NULL last, so the same input always gives the same list; Spark
plans them as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import ratio, to_double
from orderlens.functions.scoring import SEGMENT_CHURN_RISK

CHURN_LIST_SIZE = 50
TOP_LOCATIONS_SIZE = 25
TOP_CUSTOMERS_SIZE = 50


def _order_totals(df: DataFrame, *keys: str, extra=()) -> DataFrame:
    agg = [F.count(F.lit(1)).alias("orders"), F.sum("net_order_revenue").alias("_revenue"), *extra]
    grouped = df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)
    return grouped.withColumns(
        {"revenue": to_double(F.col("_revenue")), "aov": ratio(F.col("_revenue"), F.col("orders"))}
    ).drop("_revenue")


def kpi_summary(fact_exact: DataFrame) -> DataFrame:
    """Orders, net revenue and average order value over the whole fact; one row, (0, NULL, NULL) if empty."""
    return _order_totals(fact_exact).select("orders", "revenue", "aov")


def discount_effectiveness(fact_exact: DataFrame) -> DataFrame:
    """Orders, revenue and AOV with (1) and without (0) a discount, discounted first."""
    return (
        _order_totals(fact_exact, "has_discount")
        .select("has_discount", "orders", "revenue", "aov")
        .orderBy(F.desc("has_discount"))
    )


def discount_effectiveness_by_location(fact_exact: DataFrame) -> DataFrame:
    """Discount effectiveness per location and discount flag."""
    return _order_totals(fact_exact, "restaurant_id", "has_discount").select(
        "restaurant_id", "has_discount", "orders", "revenue", "aov"
    )


def daily_order_kpis(fact_exact: DataFrame) -> DataFrame:
    """Orders, revenue and AOV per order date; undated orders form one NULL-date row."""
    return _order_totals(fact_exact, "order_date").select("order_date", "orders", "revenue", "aov")


def loyalty_order_summary(fact_exact: DataFrame) -> DataFrame:
    """Orders, revenue, AOV and discounted orders per order loyalty flag (1, 0, NULL)."""
    return _order_totals(
        fact_exact,
        "order_loyalty_flag",
        extra=[F.count_if(F.col("has_discount") == 1).alias("discounted_orders")],
    ).select("order_loyalty_flag", "orders", "revenue", "aov", "discounted_orders")


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Customers per segment, largest segment first."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), "segment")


def rfm_score_counts(rfm: DataFrame) -> DataFrame:
    """Customers per (r, f, m) score combination, with the segment the scores give."""
    return rfm.groupBy("r_score", "f_score", "m_score", "segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_members(rfm: DataFrame, segment: str) -> DataFrame:
    """Every customer of one segment, matched exactly."""
    return rfm.where(F.col("segment") == F.lit(segment)).select(
        "user_id", "recency_days", "frequency_90d", "monetary_90d"
    )


def churn_risk_top(rfm: DataFrame, k: int = CHURN_LIST_SIZE) -> DataFrame:
    """The k churn-risk customers inactive longest."""
    return (
        rfm.where(F.col("segment") == F.lit(SEGMENT_CHURN_RISK))
        .orderBy(F.desc("recency_days"), F.asc_nulls_last("user_id"))
        .limit(k)
        .select("user_id", "recency_days", "frequency_90d", "monetary_90d")
    )


def top_locations(location_perf: DataFrame, k: int = TOP_LOCATIONS_SIZE) -> DataFrame:
    """The k locations with the highest cumulative net revenue."""
    return (
        location_perf.orderBy(F.desc("revenue_to_date"), F.asc_nulls_last("restaurant_id"))
        .limit(k)
        .select(
            "restaurant_id",
            "revenue_to_date",
            "orders_to_date",
            "aov_to_date",
            "loyalty_order_share",
            "discounted_orders_to_date",
        )
    )


def top_customers_ltv(snapshot: DataFrame, k: int = TOP_CUSTOMERS_SIZE) -> DataFrame:
    """The k customers with the highest lifetime net spend, guests' row included."""
    return (
        snapshot.orderBy(F.desc("ltv_to_date"), F.asc_nulls_last("user_id"))
        .limit(k)
        .select(
            "user_id",
            F.col("ltv_to_date").cast("double").alias("ltv_to_date"),
            "orders_to_date",
            "last_order_date",
            "loyalty_flag",
        )
    )


def partition_row_counts(fact: DataFrame) -> DataFrame:
    """Rows per published as-of partition of the order fact, newest first."""
    return fact.groupBy("as_of_date").agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("as_of_date"))
