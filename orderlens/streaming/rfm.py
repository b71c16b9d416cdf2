"""RFM scores and segments of all customers, kept current while orders stream in.

Every micro-batch changes some orders. What such an order counted for before
is taken back from its customer's totals, and what it counts for now is added;
so an order whose late lines move its date, customer or amounts counts once.
The old values come from the stored roll-ups of the changed orders alone.

Totals are kept per customer and day, in whole cents: sums can be taken back
exactly, and the last day with an order remains known when one is. Each batch
then takes new cutoffs over all customers, since these move for everyone, and
writes all scores to ``rfm/batch_id=<n>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.money import to_double
from orderlens.operators.orders import DateLike, as_date, date_lit
from orderlens.operators.rfm import cutoffs_to_lists, exact_cutoffs, metric_values, score_metrics
from orderlens.session import materialize
from orderlens.sources.layout import list_folders, path_exists
from orderlens.streaming.orders import (
    CHANGES_FOLDER,
    FOLDS,
    compact_log,
    compaction_due,
    money_of,
    read_changes,
    read_log,
    start_order_fact_stream,
)

CUSTOMERS_FOLDER = "customers"
RFM_FOLDER = "rfm"
WINDOW_DAYS = 90
TOTALS = ("orders", "cents", "loyal_orders")

DAYS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("order_day", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in (*TOTALS, "batch_id")]
)


def _counted(orders: DataFrame, as_of: DateLike) -> DataFrame:
    """What merged ``orders`` add to their customers' days (``sign`` 1), or take back (-1)."""
    orders = orders.where((F.col("has_items") == 1) & (F.col("order_day") <= F.unix_date(date_lit(as_of))))
    loyal = F.coalesce((F.col("order_loyalty_flag") == 1).cast("long"), F.lit(0))
    return orders.select(
        "user_id",
        "order_day",
        F.col("sign").alias("orders"),
        (F.col("sign") * (F.col("gross_cents") + F.col("option_cents"))).alias("cents"),
        (F.col("sign") * loyal).alias("loyal_orders"),
    )


def add_up_days(days: DataFrame) -> DataFrame:
    """Totals per customer and day; days whose orders were all taken back are gone."""
    return days.groupBy("user_id", "order_day").agg(*(F.sum(c).alias(c) for c in TOTALS)).where("orders != 0 or cents != 0 or loyal_orders != 0")


def customer_day_changes(spark: SparkSession, output_dir: str, batch_id: int, as_of: DateLike) -> DataFrame:
    """How batch ``batch_id`` changes the totals per customer and day."""
    arrived = spark.read.parquet(f"{output_dir}/{CHANGES_FOLDER}/batch_id={batch_id}")
    first, last = arrived.agg(F.min("order_id"), F.max("order_id")).first()
    # Order numbers rise with time, so this range leaves most stored files unread.
    earlier = read_changes(spark, output_dir, before=batch_id).where(F.col("order_id").between(first, last)).drop("batch_id")
    earlier = earlier.join(arrived.select("order_id"), "order_id", "left_semi")
    rollups = earlier.withColumn("is_earlier", F.lit(True)).unionByName(arrived.withColumn("is_earlier", F.lit(False)))
    before = F.struct(F.lit(-1).cast("long").alias("sign"), *(fold(F.when(F.col("is_earlier"), F.col(c))).alias(c) for c, fold in FOLDS.items()))
    now = F.struct(F.lit(1).cast("long").alias("sign"), *(fold(c).alias(c) for c, fold in FOLDS.items()))
    versions = rollups.groupBy("order_id").agg(F.array(before, now).alias("versions"))
    return add_up_days(_counted(versions.select(F.inline("versions")), as_of))


def metrics_from_days(days: DataFrame, as_of: DateLike) -> DataFrame:
    """Recency, frequency and spend of every customer with an order, from totals per day.

    Guests form one customer, whose frequency and spend are 0.
    """
    d = date_lit(as_of)
    recent = F.col("user_id").isNotNull() & (F.col("order_day") >= F.unix_date(F.date_sub(d, WINDOW_DAYS)))
    zero = F.lit(0).cast("long")
    # Gathered by customer at once, which serves both sums.
    customers = add_up_days(days.repartition("user_id")).where("orders > 0").groupBy("user_id").agg(
        F.max("order_day").alias("last_day"),
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), zero).alias("frequency_90d"),
        F.coalesce(F.sum(F.when(recent, F.col("cents"))), zero).alias("cents"),
        F.sum("loyal_orders").alias("loyal_orders"),
    )
    return customers.select(
        "user_id",
        (F.unix_date(d) - F.col("last_day")).alias("recency_days"),
        "frequency_90d",
        to_double(money_of(F.col("cents"))).alias("monetary_90d"),
        (F.col("loyal_orders") > 0).cast("int").alias("loyalty_flag"),
        d.alias("as_of_date"),
    )


def start_rfm_stream(
    spark: SparkSession,
    items_dir: str,
    options_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    as_of: DateLike,
    *,
    compact_every: int | None = None,
    **options,
) -> StreamingQuery:
    """Start the stream that keeps the scores at D current; ``options`` are those of the order fact's stream.

    Each output folder belongs to one D. A replayed batch works from what was
    written before it and overwrites its own folders.
    """
    output_dir, as_of = output_dir.rstrip("/"), as_date(as_of)
    customers = f"{output_dir}/{CUSTOMERS_FOLDER}"

    def score_batch(session: SparkSession, batch_id: int) -> None:
        changes = customer_day_changes(session, output_dir, batch_id, as_of)
        changes.write.mode("overwrite").parquet(f"{customers}/{CHANGES_FOLDER}/batch_id={batch_id}")
        metrics = materialize(metrics_from_days(read_log(session, customers, DAYS_SCHEMA, before=batch_id + 1), as_of))
        scores = score_metrics(metrics, cutoffs_to_lists(exact_cutoffs(metric_values(metrics, []))))
        scores.write.mode("overwrite").parquet(f"{output_dir}/{RFM_FOLDER}/batch_id={batch_id}")
        if compaction_due(batch_id, compact_every):
            compact_log(session, customers, DAYS_SCHEMA, add_up_days, through=batch_id)

    return start_order_fact_stream(
        spark, items_dir, options_dir, output_dir, checkpoint_dir, compact_every=compact_every, after_batch=score_batch, **options
    )


def current_rfm(spark: SparkSession, output_dir: str) -> DataFrame:
    """The scores of the last micro-batch that was written whole."""
    folder = f"{output_dir.rstrip('/')}/{RFM_FOLDER}"
    batches = sorted((int(name.split("=")[1]) for name in list_folders(spark, folder) if name.startswith("batch_id=")), reverse=True)
    last = next(n for n in batches if path_exists(spark, f"{folder}/batch_id={n}/_SUCCESS"))
    return spark.read.parquet(f"{folder}/batch_id={last}")
