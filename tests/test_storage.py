"""Raw and curated layers: overwrite semantics, logs, catalog and range-split reads."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.operators import orders
from orderlens.sources import catalog
from orderlens.sources.tables import ParquetFolderSource, RangeSplit
from tests.fixtures import edge_tables


@pytest.fixture()
def source(spark, scratch):
    items, options = edge_tables(spark)
    folder = os.path.join(scratch, "source")
    items.write.parquet(f"{folder}/order_items.parquet")
    options.write.parquet(f"{folder}/order_item_options.parquet")
    spark.createDataFrame([(dt.date(2024, 1, 1),)], "date_key date").write.parquet(f"{folder}/date_dim.parquet")
    return ParquetFolderSource(spark, folder)


@settings(max_examples=40, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 150)), max_size=40),
    lower=st.integers(-20, 60),
    width=st.integers(0, 100),
    parts=st.integers(1, 9),
)
def test_range_split_returns_every_row_once(values, lower, width, parts):
    split = RangeSplit("k", lower, lower + width, parts)
    preds = split.predicates()

    def holds(pred, v):
        # Evaluate the generated predicate text for one value (SQL three-valued logic for NULL).
        env = {"k": v}
        if v is None:
            return "IS NULL" in pred or pred == "1 = 1"
        expr = pred.replace("AND", "and").replace("OR k IS NULL", "").replace("1 = 1", "True")
        return eval(expr, {}, env)

    for v in values:
        assert sum(1 for p in preds if holds(p, v)) == 1, (v, preds)


def test_range_split_read_equals_whole_table(spark, source):
    whole = source.read("order_items")
    for parts in (1, 3, 7):
        split = source.read("order_items", RangeSplit("order_id", 2, 6, parts))
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
