"""The five dashboard reports for one as-of date, from the catalog tables or the published folders.

Either way, only the partition of that date is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.orders import DateLike, as_date, date_lit, fact_from_published
from orderlens.schemas import CURATED
from orderlens.sources.layout import read_partition

REPORT_NAMES = ("kpi_summary", "segment_distribution", "churn_risk_top", "top_locations", "discount_effectiveness")


def dashboard_reports(spark: SparkSession, database: str, as_of: DateLike) -> dict[str, DataFrame]:
    """Headline figures, segment sizes, churn list, top locations and discount effectiveness, from the catalog tables."""
    return _reports(lambda name: spark.table(f"`{database}`.`{name}`").where(F.col("as_of_date") == date_lit(as_of)))


def published_reports(spark: SparkSession, root: str, as_of: DateLike) -> dict[str, DataFrame]:
    """The same reports, read straight from the folders that were published for D under ``root``."""
    return _reports(lambda name: read_partition(spark, root, name, as_date(as_of), CURATED[name]))


def _reports(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    fact = fact_from_published(table("fact_order_revenue"))
    rfm = table("customer_rfm_daily")
    return {
        "kpi_summary": reports.kpi_summary(fact),
        "segment_distribution": reports.segment_distribution(rfm),
        "churn_risk_top": reports.churn_risk_top(rfm),
        "top_locations": reports.top_locations(table("location_daily_perf")),
        "discount_effectiveness": reports.discount_effectiveness(fact),
    }


def _in_order(df: DataFrame) -> DataFrame:
    """``df`` with each row's place, from 1, in ``position``. A report has few rows, so one task numbers them."""
    return df.withColumn("_order", F.monotonically_increasing_id()).withColumn("position", F.row_number().over(Window.orderBy("_order"))).drop("_order")


def reports_as_measures(results: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table with a row for each report row and measure.

    ``label`` is what the row is about (segment, customer, location, discount
    flag; null for the headline figures), ``value`` the measure as a double.
    """
    parts = []
    for name, df in results.items():
        label, *measures = [None, *df.columns] if name == "kpi_summary" else df.columns
        values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        text = (F.col(label) if label else F.lit(None)).cast("string")
        parts.append(_in_order(df).select(F.lit(name).alias("report"), "position", text.alias("label"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def reports_as_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table: report name, row position from 1 and the row as JSON, NULL fields included.

    A report has few rows, so numbering them in one task is fine.
    """
    out = None
    in_order = Window.orderBy("_order")
    for name, df in results.items():
        rows = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        rows = rows.withColumn("_order", F.monotonically_increasing_id())
        rows = rows.select(F.lit(name).alias("report"), F.row_number().over(in_order).alias("position"), "row_json")
        out = rows if out is None else out.unionByName(rows)
    return out
