"""Digests of long texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str = "") -> DataFrame:
    """(``key``, sha256): lower-case hex digest of each key's texts, joined in their order.

    A key's rows pass through one task, since such a digest can only be made
    in order, but one after another: no row ever holds the joined text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, digests = [], []
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = (part.as_py() or "").encode()
                if state is not None and k == current:
                    state.update(separator.encode() + part)
                    continue
                if state is not None:
                    keys.append(current)
                    digests.append(state.hexdigest())
                current, state = k, hashlib.sha256(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(digests, pa.string())], [key, "sha256"])
            kind = batch.column(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], [key, "sha256"])

    schema = T.StructType([rows.schema[key], T.StructField("sha256", T.StringType())])
    return rows.repartition(key).sortWithinPartitions(key, order).select(key, text).mapInArrow(digest, schema)
