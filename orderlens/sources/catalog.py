"""Catalog tables over the curated folders.

Each curated dataset is registered once as an external Parquet table
partitioned by ``as_of_date`` at its folder. Partitions written later are
made visible by recovering partitions from the folder listing, which is
safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import CURATED
from orderlens.sources.layout import CURATED_FOLDERS, join, qualified


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(database: str, dataset: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` text generated from the dataset's schema."""
    schema = CURATED[dataset]
    cols = ",\n  ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    return (
        f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(dataset)} (\n  {cols}\n)\n"
        f"USING parquet\nPARTITIONED BY (as_of_date)\nLOCATION {_literal(location)}"
    )


def register_curated_tables(spark: SparkSession, database: str, root: str) -> list[str]:
    """Create the database and the four tables if absent, then recover their partitions.

    A table that already stands for another root is an error.
    """
    db_location = join(root, f"catalog/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(db_location)}")
    names = []
    for dataset, folder in CURATED_FOLDERS.items():
        spark.sql(table_ddl(database, dataset, join(root, folder)))
        name = f"{database}.{dataset}"
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(dataset)}")
        location = described.where("col_name = 'Location'").first()["data_type"]
        if qualified(spark, location) != qualified(spark, join(root, folder)):
            raise ValueError(f"{name} is registered at {location}; use another database for {root}")
        spark.catalog.recoverPartitions(name)
        names.append(name)
    return names


def visible_partition_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows per table and visible ``as_of_date`` partition."""
    parts = [
        spark.table(f"{_quote(database)}.{_quote(dataset)}")
        .groupBy("as_of_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(dataset).alias("table_name"), "as_of_date", "row_count")
        for dataset in CURATED_FOLDERS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curated_sql(spark: SparkSession, database: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-written SQL with bound parameters (``:name``) against the curated tables.

    Table names in the text resolve in ``database``; the result is a typed,
    lazy DataFrame. The session's current database stays as it was.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql, args=args or {})
    finally:
        spark.catalog.setCurrentDatabase(before)
