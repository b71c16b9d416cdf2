"""Source connections: where the order database's tables are read from.

A source hands out whole tables as DataFrames with their declared schema.
Two kinds exist: a JDBC database (the production source) and a folder of
Parquet files, one per table (``<folder>/<table>.parquet``), which stands
in for the database wherever a copy of its tables is at hand.

Both can split a read into parallel ranges of a numeric column. The ranges
cover every row exactly once: the first range also takes values below the
lower bound and NULLs, the last takes values at or above the upper bound.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeSplit:
    """Read a table in ``parts`` ranges of ``column`` between ``lower`` and ``upper``."""

    column: str
    lower: int
    upper: int
    parts: int

    def predicates(self) -> list[str]:
        """SQL predicates, one per range, that together select every row once."""
        if self.parts < 1:
            raise ValueError("a split needs at least one part")
        col = f'"{self.column}"' if not self.column.isidentifier() else self.column
        span = self.upper - self.lower
        parts = min(self.parts, span)
        if parts <= 1:
            return ["1 = 1"]
        bounds = [self.lower + (span * i) // parts for i in range(1, parts)]
        preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
        preds += [f"{col} >= {a} AND {col} < {b}" for a, b in zip(bounds, bounds[1:])]
        preds.append(f"{col} >= {bounds[-1]}")
        return preds


class ParquetFolderSource:
    """Tables stored as ``<folder>/<table>.parquet``."""

    def bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of a numeric column (a one-row aggregate)."""
        row = self.read(table).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
        return row["lo"], row["hi"]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, split: RangeSplit | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        if split is None:
            return df
        # Each range is its own filtered scan; the filters reach the Parquet reader.
        return reduce(DataFrame.unionAll, [df.where(pred) for pred in split.predicates()])


@dataclass
class JdbcSource:
    """Tables of a database reached over JDBC, read with the schema the database declares.

    Timestamps without a zone are read as wall-clock times, not in the JVM's
    time zone; the order operators take them as UTC.
    """

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)
    table_prefix: str = ""

    def bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of a numeric column, computed by the database."""
        query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table_prefix}{table}"
        reader = self.spark.read.format("jdbc").option("url", self.url).option("query", query)
        row = reader.options(**self.properties).load().first()
        return row["lo"], row["hi"]

    def read(self, table: str, split: RangeSplit | None = None) -> DataFrame:
        name = f"{self.table_prefix}{table}"
        properties = {"preferTimestampNTZ": "true"} | self.properties
        if split is None:
            return self.spark.read.jdbc(self.url, name, properties=properties)
        return self.spark.read.jdbc(self.url, name, predicates=split.predicates(), properties=properties)


def split_for(source, table: str, column: str, parts: int) -> RangeSplit | None:
    """A range split of ``table`` on ``column`` into ``parts`` reads, or None for an empty table."""
    lo, hi = source.bounds(table, column)
    if lo is None or hi is None:
        return None
    return RangeSplit(column, int(lo), int(hi) + 1, parts)
