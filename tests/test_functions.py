"""Column functions: time parsing, scoring bands and segment rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.scoring import rfm_segment, score_high_better, score_low_better
from orderlens.functions.timeparse import parse_utc_timestamp, utc_date

CASES = [
    ("2025-01-01 10:00:00", dt.date(2025, 1, 1)),
    ("2025-01-01T23:30:00-05:00", dt.date(2025, 1, 2)),
    ("2025-01-01T00:30:00+05:30", dt.date(2024, 12, 31)),
    ("2025-01-01T10:00:00.123456Z", dt.date(2025, 1, 1)),
    ("2025-05-15T11:46:34.118808", dt.date(2025, 5, 15)),
    ("2025-13-45 25:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("31/12/2025 10:00", None),
    ("N/A", None),
    ("", None),
    ("2025-01-01", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_order_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
        got = [r.d for r in df.select(utc_date(parse_utc_timestamp(F.col("s"))).alias("d")).collect()]
        assert got == [d for _, d in CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _scores(spark, values, cutoffs):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    out = df.select(
        score_high_better(F.col("v"), cutoffs).alias("hi"), score_low_better(F.col("v"), cutoffs).alias("lo")
    ).collect()
    return [r.hi for r in out], [r.lo for r in out]


def test_bands_take_the_lower_score_on_equality(spark):
    hi, lo = _scores(spark, [0, 1, 1.5, 2, 3, 4, 5, None], [1, 2, 3, 4])
    assert hi == [1, 1, 2, 2, 3, 4, 5, 5]
    assert lo == [5, 5, 4, 4, 3, 2, 1, 1]


def test_repeated_cutoffs_skip_scores(spark):
    hi, _ = _scores(spark, [0, 1, 2], [0, 0, 0, 1])
    assert hi == [1, 4, 5]


def test_segment_rules_first_match_wins(spark):
    rows = [(5, 5, 5), (4, 4, 3), (2, 2, 5), (1, 3, 1), (4, 2, 5), (5, 1, 1), (3, 3, 3), (2, 1, 4)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    got = [r.s for r in df.select(rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()]
    assert got == ["VIP", "Regular", "Churn_Risk", "Regular", "New_or_Returning", "New_or_Returning", "Regular", "Churn_Risk"]
