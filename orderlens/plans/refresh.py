"""The daily chain: extract, curated build, publishing, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.orders import as_date
from orderlens.plans.curate import build_curated
from orderlens.plans.dashboard import dashboard_reports
from orderlens.plans.extract import extract_snapshot
from orderlens.sources.catalog import register_curated_tables

DEFAULT_DATABASE = "orderlens_curated"


def daily_refresh(
    spark: SparkSession,
    source,
    root: str,
    extract_date: str,
    database: str = DEFAULT_DATABASE,
    *,
    exact: bool = True,
    split_columns: dict[str, str] | None = None,
    parallel_reads: int = 1,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Extract, build D = E, register, and answer the reports at D.

    Returns the rows per curated dataset visible in the catalog at D, and the
    five report DataFrames. ``split_columns`` and ``parallel_reads`` are
    passed to the extract (parallel range reads of the large tables).
    """
    as_of = as_date(extract_date)
    extract_snapshot(
        spark, source, root, as_of.isoformat(), split_columns=split_columns, parallel_reads=parallel_reads
    )
    build_curated(spark, root, as_of.isoformat(), exact=exact)
    register_curated_tables(spark, database, root)
    counts = None
    for name in ("fact_order_revenue", "customer_daily_snapshot", "customer_rfm_daily", "location_daily_perf"):
        part = (
            spark.table(f"`{database}`.`{name}`")
            .where(F.col("as_of_date") == F.lit(as_of))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("dataset"), F.lit(as_of).alias("as_of_date"), "row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts, dashboard_reports(spark, database, as_of)
