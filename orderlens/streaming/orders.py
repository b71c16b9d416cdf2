"""Keep the order revenue fact current while order lines and options stream in.

Both tables are read as file streams with their declared schemas and unioned
into one stream of order rows. Each micro-batch rolls its own rows up per
order (smallest customer and location, earliest date, loyalty, item and option
money in whole cents, discount flag, line numbers) and writes the
roll-up to ``changes/batch_id=<n>/``. Nothing is kept in the stream's state.

Line numbers are kept as the bits of a whole number, 64 of them to a row, so
that merging needs no lists. An order has a row for each block of 64 line
numbers that occurs in it, which is nearly always one.

Roll-ups of one order merge by the same rules that made them, in any order, so
an order's current values are the merge of all its roll-ups. Options may come
before their lines; an order is published once it has a usable item row. A
replayed batch has the same rows and overwrites its own folder, so a stop and
restart never loses or doubles one.

:func:`compact_changes` merges all roll-ups up to a batch into
``compacted/through_batch=<n>/``, one row per order and block. Readers start from the
last of these folders and add only the batches after it. Each compaction waits until
the batches have doubled since the one before, so all of them together write
about twice the roll-ups, however long the stream runs. Folders that a compaction covers are left in
place: an expiry rule of the storage may remove them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.money import line_amount
from orderlens.functions.timeparse import parse_utc_timestamp, utc_date
from orderlens.operators.orders import drop_missing_keys, loyalty_flag
from orderlens.schemas import ORDER_ITEM_OPTIONS, ORDER_ITEMS, SUM_MONEY
from orderlens.sources.layout import list_folders, path_exists

CHANGES_FOLDER = "changes"

COMPACTED_FOLDER = "compacted"

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("order_day", T.IntegerType()),
        T.StructField("order_loyalty_flag", T.IntegerType()),
        T.StructField("gross_cents", T.LongType()),
        T.StructField("line_block", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("option_cents", T.LongType()),
        T.StructField("has_discount", T.IntegerType()),
        T.StructField("has_items", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _cents(amount) -> F.Column:
    return F.coalesce((amount * F.lit(100)).cast(T.LongType()), F.lit(0).cast(T.LongType()))


def order_row_stream(items: DataFrame, options: DataFrame) -> DataFrame:
    """Project both (streaming or batch) tables to one row shape keyed by ``order_id``."""
    item_rows = drop_missing_keys(items).select(
        "order_id",
        "user_id",
        "restaurant_id",
        F.unix_date(utc_date(parse_utc_timestamp(F.col("creation_time_utc")))).alias("order_day"),
        loyalty_flag(F.col("is_loyalty")).alias("order_loyalty_flag"),
        _cents(line_amount(F.col("item_price"), F.col("item_quantity"))).alias("gross_cents"),
        F.shiftright("lineitem_id", 6).alias("line_block"),
        F.expr("shiftleft(1L, lineitem_id & 63)").alias("lines"),
        F.lit(0).cast(T.LongType()).alias("option_cents"),
        F.lit(0).alias("has_discount"),
        F.lit(1).alias("has_items"),
    )
    option_rows = drop_missing_keys(options).select(
        "order_id",
        F.lit(None).cast(T.StringType()).alias("user_id"),
        F.lit(None).cast(T.StringType()).alias("restaurant_id"),
        F.lit(None).cast(T.IntegerType()).alias("order_day"),
        F.lit(None).cast(T.IntegerType()).alias("order_loyalty_flag"),
        F.lit(0).cast(T.LongType()).alias("gross_cents"),
        F.lit(0).alias("line_block"),
        F.lit(0).cast(T.LongType()).alias("lines"),
        _cents(line_amount(F.col("option_price"), F.col("option_quantity"))).alias("option_cents"),
        F.when(F.col("option_price") < 0, F.lit(1)).otherwise(F.lit(0)).alias("has_discount"),
        F.lit(0).alias("has_items"),
    )
    return item_rows.unionByName(option_rows)


FOLDS = {
    "user_id": F.min,
    "restaurant_id": F.min,
    "order_day": F.min,
    "order_loyalty_flag": F.max,
    "gross_cents": F.sum,
    "option_cents": F.sum,
    "has_discount": F.max,
    "has_items": F.max,
}
"""How order rows, or roll-ups of them, are folded into one."""


def merge_rollups(rows: DataFrame) -> DataFrame:
    """One roll-up per order and block of line numbers, from order rows or from any number of roll-ups."""
    # Few rows of one batch share an order, so folding them before the shuffle too would only cost time.
    by_order = rows.repartition("order_id").groupBy("order_id", "line_block")
    return by_order.agg(*(fold(c).alias(c) for c, fold in FOLDS.items()), F.bit_or("lines").alias("lines"))


def merge_orders(rollups: DataFrame, count_lines: bool = True) -> DataFrame:
    """One row per order from any number of roll-ups, with its number of distinct lines unless that isn't needed."""
    if not count_lines:
        return rollups.repartition("order_id").groupBy("order_id").agg(*(fold(c).alias(c) for c, fold in FOLDS.items()))
    lines = F.sum(F.bit_count("lines")).alias("lineitems_count")
    return merge_rollups(rollups).groupBy("order_id").agg(*(fold(c).alias(c) for c, fold in FOLDS.items()), lines)


def read_order_streams(spark: SparkSession, items_dir: str, options_dir: str, files_per_batch: int | None = None):
    """Open both input folders as file streams with the declared schemas."""

    def stream(path, schema):
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    return stream(items_dir, ORDER_ITEMS), stream(options_dir, ORDER_ITEM_OPTIONS)


def start_order_fact_stream(
    spark: SparkSession,
    items_dir: str,
    options_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    compact_every: int | None = None,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Start the stream that writes each micro-batch's order roll-ups under ``output_dir``.

    ``after_batch`` is called with each batch that is written. It is called
    again with the same batch if that is replayed. With ``compact_every`` = k,
    all roll-ups so far are merged after k, 2k, 4k, 8k, ... micro-batches.
    """
    items, options = read_order_streams(spark, items_dir, options_dir, files_per_batch)
    target = f"{output_dir.rstrip('/')}/{CHANGES_FOLDER}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_rollups(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        if after_batch:
            after_batch(batch.sparkSession, batch_id)
        if compaction_due(batch_id, compact_every):
            compact_changes(batch.sparkSession, output_dir, through=batch_id)

    writer = order_row_stream(items, options).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compaction_due(batch_id: int, compact_every: int | None) -> bool:
    """Whether a log is compacted after this batch: when k, 2k, 4k, ... batches are written, with k = ``compact_every``."""
    if not compact_every or (batch_id + 1) % compact_every:
        return False
    return ((batch_id + 1) // compact_every).bit_count() == 1


def read_log(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a log that matter: its last compaction and every batch after it.

    With ``before``, as the log stood before that batch was written.
    """
    base = folder.rstrip("/")
    compactions = f"{base}/{COMPACTED_FOLDER}"
    written = [int(name.split("=")[1]) for name in list_folders(spark, compactions) if name.startswith("through_batch=")]
    usable = [n for n in written if before is None or n < before]
    # A compaction counts once its write was completed.
    last = next((n for n in sorted(usable, reverse=True) if path_exists(spark, f"{compactions}/through_batch={n}/_SUCCESS")), None)
    batches = spark.read.schema(schema).parquet(f"{base}/{CHANGES_FOLDER}")
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    if last is None:
        return batches
    compacted = spark.read.schema(schema).parquet(f"{compactions}/through_batch={last}")
    return compacted.unionByName(batches.where(F.col("batch_id") > last))


def compact_log(
    spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], through: int | None = None
) -> int | None:
    """``merge`` the rows of a log up to batch ``through`` (default: the last one) into a new compaction; returns that batch."""
    last = through if through is not None else read_log(spark, folder, schema).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    merged = merge(read_log(spark, folder, schema, before=last + 1)).withColumn("batch_id", F.lit(last).cast("long"))
    merged.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{COMPACTED_FOLDER}/through_batch={last}")
    return int(last)


def read_changes(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame:
    """The order roll-ups written so far, or before a batch."""
    return read_log(spark, output_dir, ROLLUP_SCHEMA, before)


def compact_changes(spark: SparkSession, output_dir: str, through: int | None = None) -> int | None:
    """Merge the order roll-ups up to a batch into one row per order and block of line numbers; returns that batch."""
    return compact_log(spark, output_dir, ROLLUP_SCHEMA, merge_rollups, through)


def money_of(cents: F.Column) -> F.Column:
    return (cents.cast(SUM_MONEY) / F.lit(100)).cast(SUM_MONEY)


def _money(cents: str) -> F.Column:
    return money_of(F.col(cents))


def current_fact_exact(changes: DataFrame, count_lines: bool = True) -> DataFrame:
    """The order fact that the roll-ups ``changes`` add up to, in its exact form.

    Without ``count_lines`` it has no ``lineitems_count``, and each order is merged in one step instead of two.
    """
    return merge_orders(changes, count_lines).where("has_items = 1").select(
        "order_id",
        "user_id",
        "restaurant_id",
        F.date_from_unix_date(F.col("order_day")).alias("order_date"),
        "order_loyalty_flag",
        _money("gross_cents").alias("gross_item_revenue"),
        *(["lineitems_count"] if count_lines else []),
        _money("option_cents").alias("option_revenue"),
        "has_discount",
        money_of(F.col("gross_cents") + F.col("option_cents")).alias("net_order_revenue"),
    )
