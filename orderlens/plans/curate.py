"""Curated build: the four dated datasets from one extract.

For as-of date D the job reads only the raw snapshot of its extract date,
then writes, each into partition ``as_of_date = D`` and replacing only that
partition:

1. ``fact_order_revenue`` (curated/facts) - written first and read back, so
   the three datasets after it reuse the stored fact instead of recomputing
   it from raw lines;
2. ``customer_daily_snapshot`` (curated/snapshots) - also read back;
3. ``customer_rfm_daily`` (curated/snapshots) from the stored snapshot;
4. ``location_daily_perf`` (curated/facts) from the stored fact.

The run log, one row per dataset, is written last as the completion mark,
and emptied before a rebuild writes anything. A date without a filled run log is incomplete and is rebuilt whole by
:func:`resume_curated_build`. A backfill builds a range of as-of dates from
one extract in the same four steps, each step covering all dates at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.customers import customer_snapshot_backfill, customer_daily_snapshot
from orderlens.operators.dates import date_range
from orderlens.operators.locations import location_daily_perf, location_perf_backfill
from orderlens.operators.orders import as_date, fact_from_published, order_fact_exact, publish_fact
from orderlens.operators.rfm import rfm_from_snapshot
from orderlens.plans.extract import read_raw
from orderlens.schemas import CURATED, RUN_LOG
from orderlens.sources.layout import (
    CURATE_JOB,
    CURATED_FOLDERS,
    join,
    log_folder,
    log_is_complete,
    overwrite_folder,
    overwrite_partition,
    overwrite_partitions,
    read_dataset,
    read_partition,
    reopen_log,
    today_utc,
)

DATASETS = tuple(CURATED_FOLDERS)


def read_raw_orders(spark: SparkSession, root: str, extract_date: str) -> tuple[DataFrame, DataFrame]:
    """Order items and options of one extract."""
    return read_raw(spark, root, "order_items", extract_date), read_raw(spark, root, "order_item_options", extract_date)


def _log_path(root: str, as_of: dt.date) -> str:
    return join(root, log_folder(CURATE_JOB, "as_of_date", as_of.isoformat()))


def write_run_log(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Write the run log of D (the completion mark of its build) and return it read back."""
    rows = [(name, CURATED_FOLDERS[name], as_of.isoformat()) for name in DATASETS]
    path = _log_path(root, as_of)
    overwrite_folder(spark.createDataFrame(rows, RUN_LOG).coalesce(1), path)
    return spark.read.schema(RUN_LOG).parquet(path)


def run_log_exists(spark: SparkSession, root: str, as_of: dt.date) -> bool:
    """Whether the build of D finished (its run log was written completely)."""
    return log_is_complete(spark, _log_path(root, as_of), RUN_LOG)


def build_curated(
    spark: SparkSession, root: str, extract_date: str | None = None, *, exact: bool = True
) -> DataFrame:
    """Build and publish the four datasets for D = the extract date; returns the run log."""
    extract_date = extract_date or today_utc()
    as_of = as_date(extract_date)
    items, options = read_raw_orders(spark, root, extract_date)
    reopen_log(spark, _log_path(root, as_of), RUN_LOG)

    overwrite_partition(publish_fact(order_fact_exact(items, options), as_of), root, "fact_order_revenue", as_of)
    fact = fact_from_published(read_partition(spark, root, "fact_order_revenue", as_of, CURATED["fact_order_revenue"]))

    overwrite_partition(customer_daily_snapshot(fact, as_of), root, "customer_daily_snapshot", as_of)
    # Read through the partitioned dataset (pruned to D), so as_of_date is a column the
    # cutoffs join on, not a constant that would turn that join into a cross join.
    snapshot = read_dataset(spark, root, "customer_daily_snapshot", CURATED["customer_daily_snapshot"]).where(
        F.col("as_of_date") == F.lit(as_of)
    )

    overwrite_partition(rfm_from_snapshot(snapshot, exact=exact), root, "customer_rfm_daily", as_of)
    overwrite_partition(location_daily_perf(fact, as_of), root, "location_daily_perf", as_of)
    return write_run_log(spark, root, as_of)


def resume_curated_build(spark: SparkSession, root: str, extract_date: str, *, exact: bool = True) -> DataFrame:
    """Rebuild D whole if its run log is missing; returns the run log of D."""
    as_of = as_date(extract_date)
    if run_log_exists(spark, root, as_of):
        return spark.read.schema(RUN_LOG).parquet(_log_path(root, as_of))
    return build_curated(spark, root, as_of.isoformat(), exact=exact)


def backfill_curated_range(
    spark: SparkSession, root: str, extract_date: str, first: str, last: str, *, exact: bool = True
) -> DataFrame:
    """Build the four datasets for every as-of date from ``first`` to ``last`` from one extract.

    Returns the run logs of all dates in the range.
    """
    dates = date_range(first, last)
    items, options = read_raw_orders(spark, root, extract_date)
    fact_exact = order_fact_exact(items, options)
    for day in dates:
        reopen_log(spark, _log_path(root, day), RUN_LOG)

    # The fact is the same for every D: computed for the first date and copied to the folders of the others.
    overwrite_partition(publish_fact(fact_exact, dates[0]), root, "fact_order_revenue", dates[0])
    published = read_partition(spark, root, "fact_order_revenue", dates[0], CURATED["fact_order_revenue"])
    for day in dates[1:]:
        overwrite_partition(published, root, "fact_order_revenue", day)
    fact = fact_from_published(published)

    overwrite_partitions(customer_snapshot_backfill(fact, dates), root, "customer_daily_snapshot", dates)
    snapshots = read_dataset(spark, root, "customer_daily_snapshot", CURATED["customer_daily_snapshot"]).where(
        F.col("as_of_date").between(F.lit(dates[0]), F.lit(dates[-1]))
    )
    overwrite_partitions(rfm_from_snapshot(snapshots, exact=exact), root, "customer_rfm_daily", dates)
    overwrite_partitions(location_perf_backfill(fact, dates), root, "location_daily_perf", dates)
    logs = [write_run_log(spark, root, d) for d in dates]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def curated_row_counts(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Rows per curated dataset and as-of date, read from the folders."""
    parts = []
    for name in DATASETS:
        df = read_dataset(spark, root, name, CURATED[name])
        if dates is not None:
            df = df.where(F.col("as_of_date").isin([as_date(d) for d in dates]))
        counted = df.groupBy("as_of_date").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("dataset"), "as_of_date", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_fact_partition(fact_exact: DataFrame, root: str, as_of) -> None:
    """Write the fact as partition ``as_of_date = as_of`` (replacing only that partition)."""
    d = as_date(as_of)
    overwrite_partition(publish_fact(fact_exact, d), root, "fact_order_revenue", d)


def read_published_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published order fact over all dates written under ``root``."""
    return read_dataset(spark, root, "fact_order_revenue", CURATED["fact_order_revenue"])


QUARANTINE_FOLDER = "quarantine/order_items"


def write_quarantine(spark: SparkSession, quarantined: DataFrame, root: str) -> DataFrame:
    """Store quarantined item rows as their own table and return it read back."""
    path = join(root, QUARANTINE_FOLDER)
    overwrite_folder(quarantined, path)
    return spark.read.schema(quarantined.schema).parquet(path)
