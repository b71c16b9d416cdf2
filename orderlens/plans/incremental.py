"""Bring the published order fact from one extract to a later one.

Most orders don't change between two extracts. Both raw copies are summed up
to one narrow row per order, which tells whether the order's rows differ;
only orders that are new or changed are built again, the others are taken
over from the fact published earlier, and orders that lost their usable
item rows go. The result equals a full build from the later extract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.orders import DateLike, as_date, date_lit, drop_missing_keys, fact_order_revenue
from orderlens.plans.curate import read_raw_orders
from orderlens.schemas import CURATED, ORDER_ITEM_OPTIONS, ORDER_ITEMS
from orderlens.session import new_work_dir
from orderlens.sources.layout import overwrite_folder, overwrite_partition, read_partition


def _row_digests(rows: DataFrame, columns: list[str], kind: int, side: int) -> DataFrame:
    """Per usable row, its order and three numbers that stand for all its values; negative for the earlier extract."""
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [F.lit(kind), *columns, *(F.col(c).isNull() for c in columns)]
    digest = F.xxhash64(*values)
    return drop_missing_keys(rows).select(
        "order_id",
        F.lit(side if kind == 0 else 0).alias("item"),
        (digest.bitwiseAND(F.lit(0xFFFFFFFF)) * side).alias("low"),
        (F.shiftright(digest, 32) * side).alias("high"),
        (F.hash(*values).cast("long") * side).alias("other"),
    )


def order_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(order_id, change) of every order with usable item rows in ``before`` or ``after`` (items, options).

    ``change`` is 'new' or 'vanished' if only one of them has such rows.
    Otherwise it is 'changed' if the order's item rows or option rows differ
    in any column or in how often a row occurs, else 'unchanged'. Rows
    without order_id or lineitem_id don't count. Rows are compared by sums of
    their hashes, 96 bits in all, which differ for different rows but for a negligible chance.
    """
    digests = [
        _row_digests(rows, schema.fieldNames(), kind, side)
        for side, tables in ((-1, before), (1, after))
        for kind, (rows, schema) in enumerate(zip(tables, (ORDER_ITEMS, ORDER_ITEM_OPTIONS)))
    ]
    orders = reduce(DataFrame.unionByName, digests).groupBy("order_id").agg(
        F.count_if(F.col("item") < 0).alias("before"),
        F.count_if(F.col("item") > 0).alias("after"),
        *(F.sum(c).alias(c) for c in ("low", "high", "other")),
    )
    same = (F.col("before") == F.col("after")) & (F.col("low") == 0) & (F.col("high") == 0) & (F.col("other") == 0)
    change = F.when(F.col("after") == 0, "vanished").when(F.col("before") == 0, "new").when(same, "unchanged").otherwise("changed")
    return orders.where("before + after > 0").select("order_id", change.alias("change"))


def advance_order_fact(spark: SparkSession, root: str, earlier: DateLike, later: DateLike) -> DataFrame:
    """Publish the order fact of extract ``later`` from the one published for ``earlier``.

    Both extracts must be in the raw layer under ``root``, and the fact of
    ``earlier`` must be published. Replaces the partition of ``later`` and
    returns it, each order with its ``change`` ('new', 'changed' or 'unchanged').
    """
    first, second = as_date(earlier), as_date(later)
    if not first < second:
        raise ValueError(f"the earlier extract must come before the later one: {first} >= {second}")
    items, options = read_raw_orders(spark, root, second.isoformat())
    work = new_work_dir(spark, "order-changes")
    overwrite_folder(order_changes(read_raw_orders(spark, root, first.isoformat()), (items, options)), work)
    changes = spark.read.schema("order_id long, change string").parquet(work)

    rebuilt = changes.where("change in ('new', 'changed')").select("order_id")
    built = fact_order_revenue(items.join(rebuilt, "order_id", "left_semi"), options.join(rebuilt, "order_id", "left_semi"), second)
    schema = CURATED["fact_order_revenue"]
    published = read_partition(spark, root, "fact_order_revenue", first, schema)
    kept = published.join(changes.where("change = 'unchanged'"), "order_id", "left_semi").withColumn("as_of_date", date_lit(second))
    overwrite_partition(kept.unionByName(built), root, "fact_order_revenue", second)
    return read_partition(spark, root, "fact_order_revenue", second, schema).join(changes, "order_id")
