"""RFM scoring rules.

Each metric is scored 1 to 5 against four ascending cutoffs. A value equal
to a cutoff takes the lower band, so repeated cutoffs skip scores; a value
above every cutoff, or a NULL value, falls through to the last band.
For frequency and spend higher is better (score = band); for recency lower
is better (score = 6 - band).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CutoffLike = Column | float | int

SEGMENT_VIP = "VIP"
SEGMENT_CHURN_RISK = "Churn_Risk"
SEGMENT_NEW_OR_RETURNING = "New_or_Returning"
SEGMENT_REGULAR = "Regular"


def _as_column(value: CutoffLike) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def score_band(value: Column, cutoffs: Sequence[CutoffLike]) -> Column:
    """1-based position of the first cutoff >= value, or len(cutoffs)+1 (also for NULL)."""
    if len(cutoffs) != 4:
        raise ValueError(f"expected four cutoffs, got {len(cutoffs)}")
    expr = F.when(value <= _as_column(cutoffs[0]), F.lit(1))
    for band, cutoff in enumerate(cutoffs[1:], start=2):
        expr = expr.when(value <= _as_column(cutoff), F.lit(band))
    return expr.otherwise(F.lit(5))


def score_high_better(value: Column, cutoffs: Sequence[CutoffLike]) -> Column:
    """Score 1-5 where larger values score higher (frequency, spend)."""
    return score_band(value, cutoffs)


def score_low_better(value: Column, cutoffs: Sequence[CutoffLike]) -> Column:
    """Score 5-1 where smaller values score higher (recency)."""
    return F.lit(6) - score_band(value, cutoffs)


def rfm_segment(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Segment by ordered rules; the first rule that matches wins."""
    return (
        F.when((r_score >= 4) & (f_score >= 4) & (m_score >= 4), F.lit(SEGMENT_VIP))
        .when((r_score <= 2) & (f_score <= 2), F.lit(SEGMENT_CHURN_RISK))
        .when((f_score <= 2) & (r_score >= 4), F.lit(SEGMENT_NEW_OR_RETURNING))
        .otherwise(F.lit(SEGMENT_REGULAR))
    )
