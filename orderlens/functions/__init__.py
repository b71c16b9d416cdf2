"""Column expressions shared by the operators: time parsing, money and RFM scoring."""

from orderlens.functions.money import line_amount, to_double
from orderlens.functions.scoring import rfm_segment, score_high_better, score_low_better
from orderlens.functions.timeparse import parse_utc_timestamp, utc_date

__all__ = [
    "line_amount",
    "parse_utc_timestamp",
    "rfm_segment",
    "score_high_better",
    "score_low_better",
    "to_double",
    "utc_date",
]
