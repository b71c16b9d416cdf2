"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Several steps can then read it without computing it again, a lost
    executor costs only the step that runs, and Spark knows the table's size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column's ``name`` as an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``, so that they can't clash with an operator's own."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def row_schema(df: DataFrame, fields: str) -> T.StructType:
    """A schema with the ``row`` of ``df`` and more ``fields``, given as ``name type, ...``."""
    return T.StructType([T.StructField("row", df.schema), *T.DataType.fromDDL(fields)])


def keyed(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text) of ``documents``, where ``row`` is the whole row and ``doc_id`` tells apart texts that share one.

    The new doc_id is the old one with a hash of the text, in the same order;
    it is null where the old one is.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return documents.select(whole_row(documents), key.alias("doc_id"), "text")


def id_type(documents: DataFrame) -> str:
    """The type of ``doc_id`` as it stands in a schema."""
    return documents.schema["doc_id"].dataType.simpleString()
