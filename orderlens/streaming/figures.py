"""Location, headline and customer figures of the streamed order fact.

They are the batch operators applied to the current fact (each order's
latest version), so a streamed figure equals its batch counterpart by
construction, and an order counts only under its final values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.customers import customer_daily_snapshot
from orderlens.operators.locations import location_daily_perf
from orderlens.operators.orders import DateLike
from orderlens.operators.reports import kpi_summary
from orderlens.streaming.orders import current_fact_exact


def location_perf_from_changes(changes: DataFrame, as_of: DateLike) -> DataFrame:
    """``location_daily_perf`` at D over the orders streamed so far."""
    return location_daily_perf(current_fact_exact(changes, count_lines=False), as_of)


def kpi_from_changes(changes: DataFrame) -> DataFrame:
    """``kpi_summary`` over the orders streamed so far."""
    return kpi_summary(current_fact_exact(changes, count_lines=False))


def customer_snapshot_from_changes(changes: DataFrame, as_of: DateLike) -> DataFrame:
    """``customer_daily_snapshot`` at D over the orders streamed so far."""
    return customer_daily_snapshot(current_fact_exact(changes, count_lines=False), as_of)
