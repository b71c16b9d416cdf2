"""Command line for the batch jobs.

    python -m orderlens extract  --root ROOT (--tables FOLDER | --jdbc-url URL) [--date E]
    python -m orderlens build    --root ROOT [--date E] [--approx]
    python -m orderlens resume   --root ROOT --date E
    python -m orderlens backfill --root ROOT --date E --first D1 --last D2
    python -m orderlens register --root ROOT [--database NAME]
    python -m orderlens refresh  --root ROOT (--tables FOLDER | --jdbc-url URL) [--date E]
    python -m orderlens report   --root ROOT [--date D]

``report`` prints the dashboard reports of a date that is already built, and
``refresh`` those of the date it built. Dates default to today in UTC. JDBC credentials come from the environment
variables named by --user-env and --password-env.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from orderlens.plans import curate, dashboard, extract, refresh
from orderlens.sources import catalog
from orderlens.sources.layout import today_utc
from orderlens.sources.tables import JdbcSource, ParquetFolderSource

REPORT_ROWS = 100
"""More rows than the longest report has."""


def _source(spark: SparkSession, args):
    if args.tables:
        return ParquetFolderSource(spark, args.tables)
    props = {"user": os.environ.get(args.user_env, ""), "password": os.environ.get(args.password_env, "")}
    if args.driver:
        props["driver"] = args.driver
    return JdbcSource(spark, args.jdbc_url, props, table_prefix=args.table_prefix)


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="orderlens")
    parser.add_argument("command", choices=["extract", "build", "resume", "backfill", "register", "refresh", "report"])
    parser.add_argument("--root", required=True, help="folder of the raw and curated layers")
    parser.add_argument("--date", default=None, help="extract date YYYY-MM-DD (default: today in UTC)")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--tables", help="folder of <table>.parquet files to extract from")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--driver")
    parser.add_argument("--table-prefix", default="")
    parser.add_argument("--user-env", default="ORDERS_DB_USER")
    parser.add_argument("--password-env", default="ORDERS_DB_PASSWORD")
    parser.add_argument("--parallel-reads", type=int, default=1)
    parser.add_argument("--database", default=refresh.DEFAULT_DATABASE)
    parser.add_argument("--approx", action="store_true", help="publish approximate RFM cutoffs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"orderlens-{args.command}")
    # Spark deletes a checkpoint once nothing refers to it.
    spark = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true").getOrCreate()
    reports = {}
    day = args.date or today_utc()
    splits = {"order_items": "order_id", "order_item_options": "order_id"}
    if args.command == "extract":
        out = extract.extract_snapshot(
            spark, _source(spark, args), args.root, day, split_columns=splits, parallel_reads=args.parallel_reads
        )
    elif args.command == "build":
        out = curate.build_curated(spark, args.root, day, exact=not args.approx)
    elif args.command == "resume":
        out = curate.resume_curated_build(spark, args.root, day, exact=not args.approx)
    elif args.command == "backfill":
        out = curate.backfill_curated_range(spark, args.root, day, args.first, args.last, exact=not args.approx)
    elif args.command == "register":
        catalog.register_curated_tables(spark, args.database, args.root)
        out = catalog.visible_partition_counts(spark, args.database)
    elif args.command == "report":
        out = curate.curated_row_counts(spark, args.root, [day])
        reports = dashboard.published_reports(spark, args.root, day)
    else:
        out, reports = refresh.daily_refresh(
            spark,
            _source(spark, args),
            args.root,
            day,
            args.database,
            exact=not args.approx,
            split_columns=splits,
            parallel_reads=args.parallel_reads,
        )
    out.show(truncate=False)
    for name, report in reports.items():
        print(name)
        report.show(REPORT_ROWS, truncate=False)


if __name__ == "__main__":
    main()
