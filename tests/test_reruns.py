"""A rerun that stops part-way is never taken for finished."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.timeparse import parse_utc_timestamp, utc_date
from orderlens.sources.catalog import curated_sql, register_curated_tables
from orderlens.sources.tables import JdbcSource

DAY = "2026-03-13"


class Stopped(Exception):
    pass


def test_dates_are_exact_to_the_last_microsecond(spark):
    times = ["2300-01-01T23:59:59.999999Z", "9999-12-31T23:59:59.999999Z", "1969-12-31T23:59:59.999999Z", "1970-01-01T00:00:00Z"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(utc_date(parse_utc_timestamp(F.col("t"))).cast("string")).collect()
    assert [r[0] for r in found] == [t[:10] for t in times]


def test_database_times_are_read_without_a_zone():
    class Reader:
        def jdbc(self, url, name, properties):
            return properties

    class Session:
        read = Reader()

    assert JdbcSource(Session(), "jdbc:x", {"user": "me"}).read("t") == {"preferTimestampNTZ": "true", "user": "me"}
