"""Folder layout of the raw and curated layers under one root.

    raw/<table>/extract_date=<E>/                 one whole copy per extract date
    curated/facts/<dataset>/as_of_date=<D>/       fact_order_revenue, location_daily_perf
    curated/snapshots/<dataset>/as_of_date=<D>/   customer_daily_snapshot, customer_rfm_daily
    logs/<job>/<date column>=<date>/              one run log per job and date

Writes replace exactly one dated folder and leave other dates alone, so a
rerun after a failure converges to what a clean run leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXTRACT_JOB = "extract_snapshot"
CURATE_JOB = "build_curated"

CURATED_FOLDERS = {
    "fact_order_revenue": "curated/facts/fact_order_revenue",
    "customer_daily_snapshot": "curated/snapshots/customer_daily_snapshot",
    "customer_rfm_daily": "curated/snapshots/customer_rfm_daily",
    "location_daily_perf": "curated/facts/location_daily_perf",
}


def join(root: str, relative: str) -> str:
    """A path under the root."""
    return f"{root.rstrip('/')}/{relative}"


def raw_folder(table: str, extract_date: str) -> str:
    """Folder of one table's copy for one extract date, relative to the root."""
    return f"raw/{table}/extract_date={extract_date}/"


def log_folder(job: str, column: str, value: str) -> str:
    """Folder of one job's log for one date, relative to the root."""
    return f"logs/{job}/{column}={value}/"


def partition_folder(dataset: str, as_of: dt.date) -> str:
    """Folder of one curated dataset's partition for one as-of date, relative to the root."""
    return f"{CURATED_FOLDERS[dataset]}/as_of_date={as_of.isoformat()}/"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-compatible file system)."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that two spellings of one folder compare equal."""
    hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def reopen_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Empty the log that an earlier run left, before this run replaces what it vouches for."""
    if path_exists(spark, path):
        overwrite_folder(spark.createDataFrame([], schema), path)


def log_is_complete(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a run finished: its log was written whole and has rows."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS") and not spark.read.schema(schema).parquet(path).isEmpty()


def today_utc() -> str:
    """Today's date in UTC as YYYY-MM-DD, the default extract date."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def overwrite_folder(df: DataFrame, path: str) -> None:
    """Replace the contents of one folder with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partition(df: DataFrame, root: str, dataset: str, as_of: dt.date) -> None:
    """Replace partition ``as_of_date = as_of`` of a curated dataset, keeping other dates.

    The rows are written straight into the dated folder, so a result with no
    rows still replaces (empties) that partition instead of leaving the old
    one in place.
    """
    data = df.drop("as_of_date")
    overwrite_folder(data, join(root, partition_folder(dataset, as_of)))


def overwrite_partitions(df: DataFrame, root: str, dataset: str, dates=None) -> None:
    """Replace the ``as_of_date`` partitions of ``dates`` (default: those in ``df``), keeping the others.

    Tasks write their own rows of every date they hold; rows are not
    gathered per date, which would put a whole date on one task. A date of
    ``dates`` that gets no rows has its partition emptied, as a single-date
    rebuild would.
    """
    written = Observation(f"dates_{dataset}")
    # The set of dates written: at most one entry per requested date.
    observed = df.observe(written, F.collect_set("as_of_date").alias("dates"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(join(root, CURATED_FOLDERS[dataset]))
    )
    if dates is None:
        return
    present = set(written.get["dates"])
    empty = df.sparkSession.createDataFrame([], df.drop("as_of_date").schema)
    for day in dates:
        if day not in present:
            overwrite_folder(empty, join(root, partition_folder(dataset, day)))


def read_dataset(spark: SparkSession, root: str, dataset: str, schema=None) -> DataFrame:
    """A curated dataset over all written dates, ``as_of_date`` from the folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(join(root, CURATED_FOLDERS[dataset]))


def read_partition(spark: SparkSession, root: str, dataset: str, as_of: dt.date, schema=None) -> DataFrame:
    """One dated partition of a curated dataset, with its ``as_of_date`` column."""
    data_schema = None
    if schema is not None:
        data_schema = T.StructType([f for f in schema.fields if f.name != "as_of_date"])
    reader = spark.read if data_schema is None else spark.read.schema(data_schema)
    return reader.parquet(join(root, partition_folder(dataset, as_of))).withColumn("as_of_date", F.lit(as_of))
