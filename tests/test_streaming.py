"""The streaming order fact equals the batch fact whatever the arrival order, across a restart."""

import datetime as dt
import os

from orderlens.operators import customers, orders, reports, rfm
from orderlens.streaming import figures
from orderlens.streaming.orders import (
    current_fact_exact,
    merge_rollups,
    order_row_stream,
    read_changes,
    start_order_fact_stream,
)
from orderlens.streaming.rfm import current_rfm, start_rfm_stream
from tests.fixtures import AS_OF, edge_tables, item, option


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[key]))


def test_stream_compacts_every_few_batches(spark, scratch):
    items, options = edge_tables(spark)
    in_items, in_options = os.path.join(scratch, "items"), os.path.join(scratch, "options")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, part in enumerate(items.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.write.parquet(f"{in_items}/{i}")
    options.write.parquet(f"{in_options}/0")
    q = start_order_fact_stream(
        spark, f"{in_items}/*", f"{in_options}/*", out, ck, files_per_batch=1, available_now=True, compact_every=2
    )
    q.awaitTermination()
    assert os.listdir(os.path.join(out, "compacted"))
    batch = orders.order_fact_exact(items, options)
    assert rows_of(current_fact_exact(read_changes(spark, out)), 0) == rows_of(batch, 0)


def test_compactions_write_in_proportion_to_the_stream(spark, scratch):
    items, options = edge_tables(spark, items=[item(n, 1, "u1", "r1", "2024-01-01 10:00:00", True, "2.00", 1) for n in range(12)], options=[])
    in_items, in_options = os.path.join(scratch, "items"), os.path.join(scratch, "options")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n in range(12):
        items.where(f"order_id = {n}").coalesce(1).write.parquet(f"{in_items}/{n}")
    options.coalesce(1).write.parquet(f"{in_options}/0")
    start_order_fact_stream(
        spark, f"{in_items}/*", f"{in_options}/*", out, ck, files_per_batch=1, available_now=True, compact_every=1
    ).awaitTermination()
    assert len(os.listdir(os.path.join(out, "changes"))) >= 12
    assert spark.read.parquet(os.path.join(out, "compacted")).count() <= 2 * 12
    assert rows_of(current_fact_exact(read_changes(spark, out)), 0) == rows_of(orders.order_fact_exact(items, options), 0)


def test_streamed_scores_take_back_what_changed_orders_counted_for(spark, scratch):
    """Made-up rows: later lines give order 4 another customer, order 2 an earlier date, order 9 a later loyalty line."""
    items, options = edge_tables(spark)
    late_items, late_options = edge_tables(
        spark,
        items=[
            item(4, 2, "u0", "r2", "2024-01-01 08:00:00", True, "1.00", 1),
            item(2, 2, "u1", "r1", "2023-06-01 00:00:00", False, "8.00", 1),
            item(9, 2, "u5", "r3", "2024-01-31 09:00:00", None, "4.01", 3),
            item(77, 1, "u7", "r3", "2024-03-31 09:00:00", True, "4.00", 1),
        ],
        options=[option(9, 1, "0.07", 3), option(3, 1, "-11.99", 1)],
    )
    in_items, in_options = os.path.join(scratch, "items"), os.path.join(scratch, "options")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    all_items, all_options = items.limit(0), options.limit(0)
    for part, (new_items, new_options) in enumerate([(items, options), (late_items, late_options), (late_items, options)]):
        new_items.write.parquet(f"{in_items}/{part}")
        new_options.write.parquet(f"{in_options}/{part}")
        start_rfm_stream(spark, f"{in_items}/*", f"{in_options}/*", out, ck, AS_OF, available_now=True, compact_every=2).awaitTermination()
        all_items, all_options = all_items.unionByName(new_items), all_options.unionByName(new_options)
        batch = rfm.customer_rfm_daily(orders.order_fact_exact(all_items, all_options), AS_OF)
        streamed = current_rfm(spark, out)
        assert streamed.columns == batch.columns
        assert rows_of(streamed, 0) == rows_of(batch, 0)
    assert "u2" not in {r.user_id for r in streamed.collect()}


def test_rollups_count_any_line_numbers_and_merge_in_one_shuffle_without_lists(spark):
    numbers = [-(2**31), -65, -1, 0, 1, 1, 63, 64, 2**31 - 1]
    items, options = edge_tables(
        spark,
        items=[item(1 + n % 2, n, "u1", "r1", "2024-01-01 10:00:00", True, "2.00", 1) for n in numbers * 2],
        options=[option(1, 64, "-1.00", 1), option(3, 1, "1.00", 1)],
    )
    rollups = merge_rollups(order_row_stream(items, options))
    fact = current_fact_exact(rollups.unionByName(merge_rollups(order_row_stream(items.limit(3), options.limit(0)))))
    assert {r.order_id: r.lineitems_count for r in fact.collect()} == {1: 3, 2: 5}
    assert rows_of(current_fact_exact(rollups), 0) == rows_of(orders.order_fact_exact(items, options), 0)
    plan = current_fact_exact(rollups)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_headline_figures_merge_each_order_in_one_step(spark):
    items, options = edge_tables(spark)
    rollups = merge_rollups(order_row_stream(items, options)).localCheckpoint()
    kpis = figures.kpi_from_changes(rollups.unionByName(rollups.where("false")))
    assert kpis.collect() == reports.kpi_summary(orders.order_fact_exact(items, options)).collect()
    plan = kpis._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [order_id") == 1
