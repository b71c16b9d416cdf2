"""RFM scoring: recency, 90-day frequency and 90-day spend, scored 1-5.

Cutoffs are the 20/40/60/80 percent quantiles of each metric over all
customers of an as-of date, the guest pseudo-customer included unless it is
left out on purpose. The quantile at p is the value at position k, the
smallest k with k/n >= p, in the ascending list of the metric's n values.

Exact cutoffs are found without gathering all values in one place:

1. a mergeable quantile sketch (KLL) of each metric is built in two levels:
   per metric and hash salt of the value, then merged per metric, so no
   single task merges every map task's partial sketch;
2. the sketch gives, per p, a narrow value band around the target position;
   one counting pass checks that the band really contains position k and
   widens it to the open side where it does not (so the answer is exact
   whatever the sketch returned);
3. only the values inside each band are ranked, to pick the k-th.

Approximate cutoffs (relative rank error 0.01) are one ``percentile_approx``
aggregation, whose rank bound is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import to_double
from orderlens.functions.scoring import rfm_segment, score_high_better, score_low_better
from orderlens.operators.customers import customer_snapshot_exact, customer_snapshots_exact
from orderlens.operators.orders import DateLike
from orderlens.session import materialize

PROBABILITIES = (0.2, 0.4, 0.6, 0.8)
METRICS = (("recency", "recency_days"), ("frequency", "frequency_90d"), ("monetary", "monetary_90d"))
"""Metric names as reported with their cutoffs, and the RFM column each one scores."""

APPROX_ACCURACY = 100
"""Sketch accuracy of published approximate cutoffs: relative rank error 1/100."""

SEARCH_SKETCH_K = 10_000
"""Size of the KLL sketch that narrows the exact search (rank error about 0.02%)."""

SEARCH_BAND = 0.001
"""Half-width of the exact search band around each target, as a fraction of the rank."""

SEARCH_SALTS = 64
"""Number of first-level sketches per metric before the final merge."""

RFM_COLUMNS = [
    "user_id",
    "recency_days",
    "frequency_90d",
    "monetary_90d",
    "loyalty_flag",
    "r_score",
    "f_score",
    "m_score",
    "segment",
    "as_of_date",
]


def rfm_metrics(snapshot: DataFrame) -> DataFrame:
    """R, F and M of each customer from a customer snapshot."""
    return snapshot.select(
        "user_id",
        F.col("days_since_last_order").alias("recency_days"),
        F.col("orders_last_90d").alias("frequency_90d"),
        to_double(F.col("spend_last_90d")).alias("monetary_90d"),
        "loyalty_flag",
        "as_of_date",
    )


def metric_values(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long form: one row per customer and metric with its non-NULL value as double."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("metric"), F.col(col).cast(T.DoubleType()).alias("value")) for name, col in METRICS]
    )
    return (
        metrics.select(*keys, F.explode(pairs).alias("_m"))
        .select(*keys, "_m.metric", "_m.value")
        .where(F.col("value").isNotNull())
    )


def _target_position(n: Column, p: float) -> Column:
    # Smallest k with k/n >= p, in exact decimal arithmetic (0.6 * 5 must be 3).
    return F.ceil(n.cast(T.DecimalType(20, 0)) * F.lit(Decimal(str(p)))).cast(T.LongType())


def approx_cutoffs(values: DataFrame, keys: Sequence[str] = (), accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate cutoffs: ``keys``, metric, p, cutoff, from one sketch per group."""
    g = [*keys, "metric"]
    sketch = values.groupBy(*g).agg(F.percentile_approx("value", list(PROBABILITIES), accuracy).alias("_q"))
    per_p = F.array(
        *[F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("cutoff")) for i, p in enumerate(PROBABILITIES)]
    )
    return sketch.select(*g, F.explode(per_p).alias("_c")).select(*g, "_c.p", "_c.cutoff")


def _narrowing_sketch(values: DataFrame, g: list[str], ranks: list[float], k: int, salts: int) -> DataFrame:
    """Per group: value count and approximate quantiles at ``ranks``, from a two-level KLL sketch."""
    salt = F.pmod(F.xxhash64(F.col("value")), F.lit(salts))
    level1 = values.groupBy(*g, salt.alias("_salt")).agg(F.kll_sketch_agg_double("value", F.lit(k)).alias("_s"))
    merged = level1.groupBy(*g).agg(F.kll_merge_agg_double("_s").alias("_s"))
    return merged.select(
        *g,
        F.kll_sketch_get_n_double("_s").alias("n"),
        F.kll_sketch_get_quantile_double("_s", F.array(*[F.lit(r) for r in ranks])).alias("_q"),
    )


def exact_cutoffs(
    values: DataFrame,
    keys: Sequence[str] = (),
    sketch_k: int = SEARCH_SKETCH_K,
    band: float = SEARCH_BAND,
    salts: int = SEARCH_SALTS,
) -> DataFrame:
    """Exact cutoffs: ``keys``, metric, p, cutoff (see module notes).

    ``values`` is scanned three times and should be materialized.
    """
    g = [*keys, "metric"]
    width = band
    lows = [max(p - width, 0.0) for p in PROBABILITIES]
    highs = [min(p + width, 1.0) for p in PROBABILITIES]
    sketch = _narrowing_sketch(values, g, lows + highs, sketch_k, salts)
    # Wide bounds: one row per group, so joining them never multiplies values.
    bounds_cols = [*g, "n"]
    for i, p in enumerate(PROBABILITIES):
        lo = F.when(F.lit(p - width > 0), F.col("_q")[i])
        hi = F.when(F.lit(p + width < 1), F.col("_q")[len(PROBABILITIES) + i])
        bounds_cols += [_target_position(F.col("n"), p).alias(f"k{i}"), lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    bounds = sketch.select(*bounds_cols)

    # One row per group and metric: small, its size set by the number of as-of dates.
    with_bounds = values.join(F.broadcast(bounds), on=g, how="inner")
    checks = with_bounds.groupBy(*g).agg(
        *[F.first(c).alias(c) for i in range(len(PROBABILITIES)) for c in (f"k{i}", f"lo{i}", f"hi{i}")],
        *[F.count_if(F.col("value") < F.col(f"lo{i}")).alias(f"below{i}") for i in range(len(PROBABILITIES))],
        *[F.count_if(F.col("value") <= F.col(f"hi{i}")).alias(f"upto{i}") for i in range(len(PROBABILITIES))],
    )
    band_cols = []
    for i, p in enumerate(PROBABILITIES):
        lo_ok = F.col(f"lo{i}").isNotNull() & (F.col(f"below{i}") < F.col(f"k{i}"))
        hi_ok = F.col(f"hi{i}").isNotNull() & (F.col(f"upto{i}") >= F.col(f"k{i}"))
        band_cols.append(
            F.struct(
                F.lit(p).alias("p"),
                F.col(f"k{i}").alias("k"),
                F.when(lo_ok, F.col(f"lo{i}")).alias("lo"),
                F.when(hi_ok, F.col(f"hi{i}")).alias("hi"),
                F.when(lo_ok, F.col(f"below{i}")).otherwise(F.lit(0).cast(T.LongType())).alias("below"),
            ).alias(f"b{i}")
        )
    bands_wide = checks.select(*g, *band_cols)
    candidates = (
        values.join(F.broadcast(bands_wide), on=g, how="inner")
        .select(
            *g,
            "value",
            F.explode(F.array(*[F.col(f"b{i}") for i in range(len(PROBABILITIES))])).alias("_b"),
        )
        .where(
            (F.col("_b.lo").isNull() | (F.col("value") >= F.col("_b.lo")))
            & (F.col("_b.hi").isNull() | (F.col("value") <= F.col("_b.hi")))
        )
        .groupBy(*g, F.col("_b.p").alias("p"), F.col("_b.k").alias("k"), F.col("_b.below").alias("below"), "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    running = Window.partitionBy(*g, "p").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        candidates.withColumn("position", F.col("below") + F.sum("copies").over(running))
        .where(F.col("position") >= F.col("k"))
        .groupBy(*g, "p")
        .agg(F.min("value").alias("cutoff"))
    )


def wide_cutoffs(cutoffs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with columns r1..r4, f1..f4, m1..m4."""
    cols = []
    for name, _ in METRICS:
        for i, p in enumerate(PROBABILITIES, start=1):
            pick = (F.col("metric") == name) & (F.abs(F.col("p") - F.lit(p)) < 1e-9)
            cols.append(F.max(F.when(pick, F.col("cutoff"))).alias(f"{name[0]}{i}"))
    if keys:
        return cutoffs.groupBy(*keys).agg(*cols)
    return cutoffs.agg(*cols)


def cutoffs_to_lists(cutoffs: DataFrame) -> dict[str, list[float | None]]:
    """Collect one date's twelve cutoffs to plain lists (a bounded, tiny result)."""
    out: dict[str, list[float | None]] = {name: [None] * len(PROBABILITIES) for name, _ in METRICS}
    for row in cutoffs.select("metric", "p", "cutoff").collect():
        idx = min(range(len(PROBABILITIES)), key=lambda j: abs(PROBABILITIES[j] - row["p"]))
        out[row["metric"]][idx] = row["cutoff"]
    return out


def score_metrics(metrics: DataFrame, cutoffs: dict[str, Sequence] | DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Scores and segment of every customer.

    ``cutoffs`` is either a mapping metric name -> four numbers (applied to all
    rows) or a wide table from :func:`wide_cutoffs` joined on ``keys``.
    """
    if isinstance(cutoffs, DataFrame):
        # One row per as-of date: a bounded table, broadcast to the metrics.
        scored = metrics.join(F.broadcast(cutoffs), on=list(keys), how="left")
        rec = [F.col(f"r{i}") for i in range(1, 5)]
        frq = [F.col(f"f{i}") for i in range(1, 5)]
        mon = [F.col(f"m{i}") for i in range(1, 5)]
    else:
        scored = metrics
        rec, frq, mon = ([F.lit(v).cast(T.DoubleType()) for v in cutoffs[name]] for name, _ in METRICS)
    r = score_low_better(F.col("recency_days"), rec)
    f = score_high_better(F.col("frequency_90d"), frq)
    m = score_high_better(F.col("monetary_90d"), mon)
    scored = scored.withColumns({"r_score": r, "f_score": f, "m_score": m})
    scored = scored.withColumn("segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    return scored.select(*RFM_COLUMNS)


def _members(metrics: DataFrame, members_only: bool) -> DataFrame:
    return metrics.where(F.col("user_id").isNotNull()) if members_only else metrics


def rfm_cutoffs(fact_exact: DataFrame, as_of: DateLike, *, exact: bool = True, members_only: bool = False) -> DataFrame:
    """The twelve cutoffs at one as-of date: metric, p, cutoff."""
    metrics = _members(rfm_metrics(customer_snapshot_exact(fact_exact, as_of)), members_only)
    if exact:
        # The exact search reads the metrics three times; the approximate one reads them once.
        metrics = materialize(metrics)
    values = metric_values(metrics, [])
    found = exact_cutoffs(values) if exact else approx_cutoffs(values)
    return found.select("metric", "p", F.col("cutoff").cast(T.DoubleType()).alias("cutoff"))


def customer_rfm_daily(
    fact_exact: DataFrame, as_of: DateLike, *, exact: bool = True, members_only: bool = False
) -> DataFrame:
    """Scores and segments of every customer at one as-of date."""
    metrics = materialize(_members(rfm_metrics(customer_snapshot_exact(fact_exact, as_of)), members_only))
    values = metric_values(metrics, [])
    found = exact_cutoffs(values) if exact else approx_cutoffs(values)
    return score_metrics(metrics, cutoffs_to_lists(found))


def rfm_scores_given_cutoffs(
    fact_exact: DataFrame,
    as_of: DateLike,
    recency: Sequence[float],
    frequency: Sequence[float],
    monetary: Sequence[float],
) -> DataFrame:
    """Scores and segments at one as-of date against caller-supplied cutoffs."""
    for name, cut in (("recency", recency), ("frequency", frequency), ("monetary", monetary)):
        if len(cut) != 4 or any(a > b for a, b in zip(cut, cut[1:])):
            raise ValueError(f"{name} cutoffs must be four non-decreasing numbers")
    metrics = rfm_metrics(customer_snapshot_exact(fact_exact, as_of))
    return score_metrics(metrics, {"recency": recency, "frequency": frequency, "monetary": monetary})


def rfm_for_dates(fact_exact: DataFrame, dates: Iterable[DateLike], *, exact: bool = True) -> DataFrame:
    """Scores and segments at every as-of date, each date scored against its own cutoffs."""
    metrics = materialize(rfm_metrics(customer_snapshots_exact(fact_exact, dates)))
    keys = ["as_of_date"]
    values = metric_values(metrics, keys)
    found = exact_cutoffs(values, keys) if exact else approx_cutoffs(values, keys)
    return score_metrics(metrics, wide_cutoffs(found, keys), keys)


def rfm_from_snapshot(snapshot: DataFrame, *, exact: bool = True) -> DataFrame:
    """Scores and segments from an already stored customer snapshot (one or many dates).

    The snapshot should be a stored table: its values are scanned several times.
    """
    metrics = rfm_metrics(snapshot)
    keys = ["as_of_date"]
    values = metric_values(metrics, keys)
    found = exact_cutoffs(values, keys) if exact else approx_cutoffs(values, keys)
    return score_metrics(metrics, wide_cutoffs(found, keys), keys)
