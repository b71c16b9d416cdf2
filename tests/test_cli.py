"""The command line runs the jobs end to end on a folder source."""

import datetime as dt
import os

from orderlens.__main__ import main
from orderlens.plans.dashboard import REPORT_NAMES
from tests.fixtures import edge_tables


def test_extract_build_register(spark, scratch, capsys):
    items, options = edge_tables(spark)
    tables = os.path.join(scratch, "tables")
    items.write.parquet(f"{tables}/order_items.parquet")
    options.write.parquet(f"{tables}/order_item_options.parquet")
    spark.createDataFrame([(dt.date(2024, 3, 31),)], "date_key date").write.parquet(f"{tables}/date_dim.parquet")
    root = os.path.join(scratch, "lake")
    main(["extract", "--root", root, "--tables", tables, "--date", "2024-03-31", "--parallel-reads", "3"])
    main(["build", "--root", root, "--date", "2024-03-31"])
    main(["register", "--root", root, "--database", "cli_lake"])
    out = capsys.readouterr().out
    assert "raw/order_items/extract_date=2024-03-31/" in out
    assert "curated/snapshots/customer_rfm_daily" in out
    assert spark.table("cli_lake.fact_order_revenue").count() == 9
    main(["report", "--root", root, "--date", "2024-03-31", "--database", "cli_lake"])
    out = capsys.readouterr().out
    assert all(name in out for name in REPORT_NAMES)
    assert "|VIP" in out


def test_refresh_with_parallel_reads(spark, scratch, capsys):
    items, options = edge_tables(spark)
    tables = os.path.join(scratch, "tables")
    items.write.parquet(f"{tables}/order_items.parquet")
    options.write.parquet(f"{tables}/order_item_options.parquet")
    spark.createDataFrame([(dt.date(2024, 3, 31),)], "date_key date").write.parquet(f"{tables}/date_dim.parquet")
    root = os.path.join(scratch, "lake")
    main(["refresh", "--root", root, "--tables", tables, "--date", "2024-03-31", "--parallel-reads", "4", "--database", "cli_refresh"])
    out = capsys.readouterr().out
    assert "customer_rfm_daily" in out
    raw = spark.read.parquet(f"{root}/raw/order_items/extract_date=2024-03-31/")
    assert raw.count() == 13
