"""Exact and approximate quantile cutoffs against a brute-force ranking."""

import math
import random
from decimal import Decimal

import pytest

from orderlens.operators.rfm import PROBABILITIES, approx_cutoffs, exact_cutoffs


def brute_force(values, p):
    ordered = sorted(values)
    n = len(ordered)
    k = math.ceil(Decimal(n) * Decimal(str(p)))
    return ordered[k - 1]


def value_frame(spark, groups, partitions=3):
    rows = [(g, "m", float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, metric string, value double").repartition(partitions)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    groups = {
        "ties": [rng.choice([0, 0, 0, 1, 2, 5]) for _ in range(500)],
        "spread": [round(rng.uniform(-50, 500), 2) for _ in range(2000)],
        "tiny": [3.0],
        "five": [5, 1, 4, 2, 3],
    }
    got = {(r.g, r.p): r.cutoff for r in exact_cutoffs(value_frame(spark, groups), ["g"]).collect()}
    for g, vals in groups.items():
        for p in PROBABILITIES:
            assert got[(g, p)] == brute_force(vals, p), (g, p)


def test_exact_survives_a_poor_sketch(spark):
    # A sketch this coarse misses the band often; the widening step must still find the exact value.
    rng = random.Random(7)
    vals = [round(rng.gauss(100, 30), 2) for _ in range(3000)]
    got = {r.p: r.cutoff for r in exact_cutoffs(value_frame(spark, {"a": vals}), ["g"], sketch_k=8, band=0.0).collect()}
    for p in PROBABILITIES:
        assert got[p] == brute_force(vals, p)


def test_exact_is_the_same_for_any_partitioning(spark):
    rng = random.Random(11)
    vals = [rng.randint(0, 400) for _ in range(1500)]
    results = []
    for parts in (1, 4, 16):
        rows = exact_cutoffs(value_frame(spark, {"a": vals}, parts), ["g"]).orderBy("p").collect()
        results.append([r.cutoff for r in rows])
    assert results[0] == results[1] == results[2]


def test_approx_within_rank_bound(spark):
    rng = random.Random(5)
    vals = [round(rng.expovariate(0.01), 2) for _ in range(5000)]
    ordered = sorted(vals)
    n = len(ordered)
    got = approx_cutoffs(value_frame(spark, {"a": vals}, 8), ["g"]).orderBy("p").collect()
    previous = -math.inf
    for r in got:
        lo_pos, hi_pos = math.floor((r.p - 0.01) * n), math.ceil((r.p + 0.01) * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == r.cutoff]
        assert positions and positions[0] <= hi_pos and positions[-1] >= lo_pos
        assert r.cutoff >= previous
        previous = r.cutoff


def test_no_values_no_cutoffs(spark):
    empty = spark.createDataFrame([], "g string, metric string, value double")
    assert exact_cutoffs(empty, ["g"]).count() == 0
    assert approx_cutoffs(empty, ["g"]).count() == 0


def test_exact_has_no_global_sort_or_single_group_collect(spark):
    plan = exact_cutoffs(value_frame(spark, {"a": [1, 2, 3]}), ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "percentile_disc" not in plan and "collect_list" not in plan
