"""Ready-to-run queries over a folder of source tables.

Every function here takes a Spark session and a folder holding the order
database's tables as ``<table>.parquet`` files, and returns a lazy
DataFrame. Dates default to the dashboard's opening as-of date; jobs that
write (extract, build, publish) write under a new folder inside the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, calendar, churn, customers, history, locations, orders, promotions, quality, reports, rfm
from orderlens.operators.dates import date_range
from orderlens.plans import curate, dashboard, extract, refresh
from orderlens.session import materialize, new_work_dir, use_utc
from orderlens.sources import catalog
from orderlens.sources.tables import ParquetFolderSource, split_for

DEFAULT_AS_OF = dt.date(2026, 3, 13)
"""The as-of date the dashboard opens on."""

COMPARE_FROM = dt.date(2026, 2, 13)
"""Earlier date of two-date comparisons: one month before the default as-of date."""

BACKFILL_FROM = dt.date(2026, 2, 14)
"""First date of backfills: four weeks ending on the default as-of date."""

EXAMPLE_CUTOFFS = {
    # Caller-chosen cutoffs for scoring: recency in days, orders in 90 days, spend in 90 days.
    "recency": (7, 30, 90, 180),
    "frequency": (0, 1, 2, 4),
    "monetary": (0.0, 25.0, 75.0, 150.0),
}


def _source(spark: SparkSession, folder: str) -> ParquetFolderSource:
    use_utc(spark)
    return ParquetFolderSource(spark, folder)


def _orders(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    src = _source(spark, folder)
    return src.read("order_items"), src.read("order_item_options")


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_fact_exact(*_orders(spark, folder))


def _stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The exact fact computed once and cut from its lineage, for queries that read it several times."""
    return materialize(_fact(spark, folder))


def _database() -> str:
    return f"orderlens_{uuid.uuid4().hex[:12]}"


# Order lines and the order fact


def order_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Key-complete order lines with parsed UTC time, order date and line revenue."""
    items, _ = _orders(spark, folder)
    return orders.clean_order_lines(items)


def fact_order_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The order revenue fact stamped with D: one row per order, undated and later orders included."""
    return orders.publish_fact(_fact(spark, folder), as_of)


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, from its item lines alone: customer, location, date, loyalty, item revenue, lines."""
    items, _ = _orders(spark, folder)
    return orders.order_item_rollup(items)


def order_option_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, from its options alone: option revenue and discount flag."""
    _, options = _orders(spark, folder)
    return orders.order_option_rollup(options)


def customer_lifetime_value(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer up to D: lifetime net spend, orders, last order and loyalty orders."""
    return customers.customer_lifetime_value(_fact(spark, folder), as_of)


def orders_outside_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders the headline reports count but customer and location figures leave out."""
    return orders.orders_outside_as_of(_fact(spark, folder), as_of)


# Customers, RFM and locations at one date


def customer_daily_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer at D: lifetime value, recency and 30/60/90-day spend and orders."""
    return customers.customer_daily_snapshot(_fact(spark, folder), as_of)


def customer_trailing_window(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per customer, net spend and orders over the N+1 dates ending at D."""
    return customers.customer_trailing_window(_fact(spark, folder), as_of, days)


def customer_rfm_daily(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores and segments at D from exact quintile cutoffs."""
    return rfm.customer_rfm_daily(_fact(spark, folder), as_of, exact=True)


def customer_rfm_daily_approx(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores and segments at D from approximate cutoffs (rank error 0.01)."""
    return rfm.customer_rfm_daily(_fact(spark, folder), as_of, exact=False)


def rfm_cutoffs(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The exact 20/40/60/80% cutoffs of recency, 90-day frequency and 90-day spend at D."""
    return rfm.rfm_cutoffs(_fact(spark, folder), as_of, exact=True)


def rfm_cutoffs_approx(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The approximate 20/40/60/80% cutoffs at D (rank error 0.01)."""
    return rfm.rfm_cutoffs(_fact(spark, folder), as_of, exact=False)


def rfm_scores_given_cutoffs(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, cutoffs=None) -> DataFrame:
    """RFM scores and segments at D against caller-chosen cutoffs."""
    cut = cutoffs or EXAMPLE_CUTOFFS
    return rfm.rfm_scores_given_cutoffs(_fact(spark, folder), as_of, cut["recency"], cut["frequency"], cut["monetary"])


def rfm_members_only(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores and segments at D with guest orders left out of rows and cutoffs."""
    return rfm.customer_rfm_daily(_fact(spark, folder), as_of, exact=True, members_only=True)


def location_daily_perf(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cumulative performance per location at D."""
    return locations.location_daily_perf(_fact(spark, folder), as_of)


# Series over many dates and comparisons between dates


def customer_snapshot_backfill(spark: SparkSession, folder: str, first=BACKFILL_FROM, last=DEFAULT_AS_OF) -> DataFrame:
    """Customer snapshots for every date of a range, in one pass."""
    return customers.customer_snapshot_backfill(_fact(spark, folder), date_range(first, last))


def rfm_backfill(spark: SparkSession, folder: str, first=BACKFILL_FROM, last=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores and segments for every date of a range, each date with its own cutoffs."""
    return rfm.rfm_for_dates(_fact(spark, folder), date_range(first, last), exact=True)


def location_perf_backfill(spark: SparkSession, folder: str, first=BACKFILL_FROM, last=DEFAULT_AS_OF) -> DataFrame:
    """Location performance for every date of a range, in one pass."""
    return locations.location_perf_backfill(_fact(spark, folder), date_range(first, last))


def segment_migration(spark: SparkSession, folder: str, first=COMPARE_FROM, second=DEFAULT_AS_OF) -> DataFrame:
    """Customers per (segment at the first date, segment at the second date) pair."""
    return history.segment_migration(_fact(spark, folder), first, second)


def customer_value_change(spark: SparkSession, folder: str, first=COMPARE_FROM, second=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, change in lifetime spend, orders and 90-day spend between two dates."""
    return history.customer_value_change(_fact(spark, folder), first, second)


def late_line_restatement(spark: SparkSession, folder: str, first=COMPARE_FROM, second=DEFAULT_AS_OF) -> DataFrame:
    """Orders new in, or restated by, a later extract compared with an earlier one."""
    items, options = _orders(spark, folder)
    return history.late_line_restatement(items, options, first, second)


# Reports


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline orders, net revenue and average order value over the whole fact."""
    return reports.kpi_summary(_fact(spark, folder))


def discount_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and AOV with and without a discount."""
    return reports.discount_effectiveness(_fact(spark, folder))


def discount_effectiveness_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Discount effectiveness per location."""
    return reports.discount_effectiveness_by_location(_fact(spark, folder))


def daily_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and AOV per order date."""
    return reports.daily_order_kpis(_fact(spark, folder))


def loyalty_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, AOV and discounted orders per order loyalty flag."""
    return reports.loyalty_order_summary(_fact(spark, folder))


def segment_distribution(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per RFM segment at D, largest first."""
    return reports.segment_distribution(customer_rfm_daily(spark, folder, as_of))


def segment_distribution_approx(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per RFM segment at D from approximate cutoffs."""
    return reports.segment_distribution(customer_rfm_daily_approx(spark, folder, as_of))


def rfm_score_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per (r, f, m) score combination at D."""
    return reports.rfm_score_counts(customer_rfm_daily(spark, folder, as_of))


def churn_risk_top(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = reports.CHURN_LIST_SIZE) -> DataFrame:
    """The k churn-risk customers inactive longest at D."""
    return reports.churn_risk_top(customer_rfm_daily(spark, folder, as_of), k)


def segment_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, segment: str = "VIP") -> DataFrame:
    """Every customer of one segment at D."""
    return reports.segment_members(customer_rfm_daily(spark, folder, as_of), segment)


def top_locations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = reports.TOP_LOCATIONS_SIZE) -> DataFrame:
    """The k locations with the highest cumulative net revenue at D."""
    return reports.top_locations(location_daily_perf(spark, folder, as_of), k)


def top_customers_ltv(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = reports.TOP_CUSTOMERS_SIZE
) -> DataFrame:
    """The k customers with the highest lifetime net spend at D."""
    return reports.top_customers_ltv(customers.customer_snapshot_exact(_fact(spark, folder), as_of), k)


# Data quality


def quarantine_bad_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows the build drops or cannot date, with reasons, stored as their own table."""
    items, _ = _orders(spark, folder)
    root = new_work_dir(spark, "quarantine")
    return curate.write_quarantine(spark, quality.quarantine_bad_order_rows(items), root)


def orphan_option_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with options but no usable item line."""
    return quality.orphan_option_orders(*_orders(spark, folder))


def unmatched_option_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Options whose order exists but whose line number matches none of its lines."""
    return quality.unmatched_option_lines(*_orders(spark, folder))


def conflicting_order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines disagree on customer or location, with the kept values."""
    items, _ = _orders(spark, folder)
    return quality.conflicting_order_attributes(items)


def duplicate_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines held by more than one item row."""
    items, _ = _orders(spark, folder)
    return quality.duplicate_item_lines(items)


def revenue_reconciliation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order counts and revenue tied out across fact, customer snapshot and locations at D."""
    # Without the line count, Spark leaves out the branch that computes it.
    needed = ["user_id", "restaurant_id", "order_date", "order_loyalty_flag", "has_discount", "net_order_revenue"]
    fact = materialize(_fact(spark, folder).select(needed))
    snapshot = customers.customer_daily_snapshot(fact, as_of)
    locs = locations.location_daily_perf(fact, as_of)
    return quality.revenue_reconciliation(fact, as_of, snapshot, locs)


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of the source tables against what the curated build needs."""
    src = _source(spark, folder)
    return quality.raw_schema_check(spark, {name: src.read(name) for name in extract.SOURCE_TABLE_NAMES})


# Source reads, extract, build and publish


def source_table_scan(spark: SparkSession, folder: str, column: str = "order_id", parts: int = 1) -> DataFrame:
    """The order lines table read whole, in ``parts`` ranges of a numeric column if asked.

    Spark reads files in parallel by itself; ranges are for databases.
    """
    src = _source(spark, folder)
    return src.read("order_items", split_for(src, "order_items", column, parts) if parts > 1 else None)


SPLIT_COLUMNS = {"order_items": "order_id", "order_item_options": "order_id"}
"""The large tables can be read in parallel ranges of their order number."""


def extract_snapshot(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF, parallel_reads: int = 1) -> DataFrame:
    """Run the extract for a date into a new raw layer and return its log."""
    root = new_work_dir(spark, "extract")
    return extract.extract_snapshot(
        spark, _source(spark, folder), root, _iso(extract_date), split_columns=SPLIT_COLUMNS, parallel_reads=parallel_reads
    )


def extract_reconciliation(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF) -> DataFrame:
    """Logged, written and source row counts of each table of an extract."""
    src = _source(spark, folder)
    root = new_work_dir(spark, "extract")
    extract.extract_snapshot(spark, src, root, _iso(extract_date))
    return extract.extract_reconciliation(spark, src, root, _iso(extract_date))


def build_curated(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF) -> DataFrame:
    """Extract, then build and publish the four datasets for D; returns the run log."""
    root = new_work_dir(spark, "curated")
    extract.extract_snapshot(spark, _source(spark, folder), root, _iso(extract_date))
    return curate.build_curated(spark, root, _iso(extract_date))


def backfill_curated_range(
    spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF, first=BACKFILL_FROM, last=DEFAULT_AS_OF
) -> DataFrame:
    """Extract once, build every date of a range; rows per dataset and date."""
    root = new_work_dir(spark, "backfill")
    extract.extract_snapshot(spark, _source(spark, folder), root, _iso(extract_date))
    curate.backfill_curated_range(spark, root, _iso(extract_date), _iso(first), _iso(last))
    return curate.curated_row_counts(spark, root, date_range(first, last))


def register_curated_tables(spark: SparkSession, folder: str, dates=(COMPARE_FROM, DEFAULT_AS_OF)) -> DataFrame:
    """Build two dates, register the catalog tables in between; visible rows per partition."""
    root = new_work_dir(spark, "catalog")
    src = _source(spark, folder)
    database = _database()
    first, *rest = [_iso(d) for d in dates]
    extract.extract_snapshot(spark, src, root, first)
    curate.build_curated(spark, root, first)
    catalog.register_curated_tables(spark, database, root)
    # Dates written after the tables exist become visible on the next registration.
    for d in rest:
        extract.extract_snapshot(spark, src, root, d)
        curate.build_curated(spark, root, d)
    catalog.register_curated_tables(spark, database, root)
    return catalog.visible_partition_counts(spark, database)


def partition_row_counts(spark: SparkSession, folder: str, dates=(COMPARE_FROM, DEFAULT_AS_OF)) -> DataFrame:
    """Publish the fact for two dates; rows per published partition, newest first."""
    root = new_work_dir(spark, "facts")
    fact = _stored_fact(spark, folder)
    for d in dates:
        curate.publish_fact_partition(fact, root, d)
    return reports.partition_row_counts(curate.read_published_fact(spark, root))


def daily_refresh(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF) -> DataFrame:
    """The whole daily chain for one date; rows per curated dataset visible at D."""
    root = new_work_dir(spark, "refresh")
    counts, _ = refresh.daily_refresh(spark, _source(spark, folder), root, _iso(extract_date), _database())
    return counts


def dashboard_reports(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF) -> DataFrame:
    """The five dashboard reports after a daily refresh, one row per report row."""
    root = new_work_dir(spark, "refresh")
    _, results = refresh.daily_refresh(spark, _source(spark, folder), root, _iso(extract_date), _database())
    return dashboard.reports_as_rows(results)


LAPSED_SPENDERS_SQL = """
SELECT user_id, ltv_to_date, last_order_date
FROM customer_daily_snapshot
WHERE as_of_date = :as_of AND ltv_to_date >= :spend AND days_since_last_order >= :days
ORDER BY ltv_to_date DESC, user_id
"""
LAPSED_SPENDERS = {"spend": 100, "days": 60}


def curated_sql(
    spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF, sql: str = LAPSED_SPENDERS_SQL, args=LAPSED_SPENDERS
) -> DataFrame:
    """Caller SQL with bound parameters over the registered curated tables after a refresh.

    By default: customers who spent much and have not ordered for some time.
    ``:as_of`` is always bound to the extract date.
    """
    root = new_work_dir(spark, "refresh")
    database = _database()
    refresh.daily_refresh(spark, _source(spark, folder), root, _iso(extract_date), database)
    return catalog.curated_sql(spark, database, sql, {**args, "as_of": orders.as_date(extract_date)})


def _iso(value) -> str:
    return orders.as_date(value).isoformat()


# Calendar and cohort figures


def holiday_order_kpis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders, revenue and AOV on holidays, weekends and other days up to D."""
    src = _source(spark, folder)
    return calendar.holiday_order_kpis(_fact(spark, folder), src.read("date_dim"), as_of)


def weekday_location_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders, revenue and AOV per location and day of the week up to D."""
    src = _source(spark, folder)
    return calendar.weekday_location_revenue(_fact(spark, folder), src.read("date_dim"), as_of)


def customer_cohorts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers by month of first order, with how many are still active at D."""
    return calendar.customer_cohorts(_fact(spark, folder), as_of)


def weekly_location_trend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per location and calendar week: orders, revenue, AOV and change on the week before."""
    src = _source(spark, folder)
    return calendar.weekly_location_trend(_fact(spark, folder), src.read("date_dim"), as_of)


# Promotions, baskets and churn


def promotion_return_rates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per promotion up to D: orders, revenue, discount given and the share of orders followed by another in 30 days."""
    items, options = _orders(spark, folder)
    return promotions.promotion_return_rates(orders.order_fact_exact(items, options), options, as_of)


def menu_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items ordered together, and how much more often than chance."""
    items, _ = _orders(spark, folder)
    return baskets.menu_item_pairs(items)


def churn_probability(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per known customer at D, the chance of no order in the next 90 days, learned from orders up to D."""
    return churn.churn_probability(_fact(spark, folder), as_of)


def published_reports(spark: SparkSession, folder: str, extract_date=DEFAULT_AS_OF) -> DataFrame:
    """The five dashboard reports of a published date as rows of one measure each, read from its folders."""
    root = new_work_dir(spark, "published")
    extract.extract_snapshot(spark, _source(spark, folder), root, _iso(extract_date))
    curate.build_curated(spark, root, _iso(extract_date))
    return dashboard.reports_as_measures(dashboard.published_reports(spark, root, extract_date))
