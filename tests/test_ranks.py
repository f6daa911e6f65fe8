"""Values at ranks against sorted lists, with few rows to a bucket so that all steps run."""

import random

import pytest

from tablescope.operators import ranks


@pytest.mark.parametrize("few", [3, 10_000])
def test_values_at_ranks_match_sorted_lists(spark, monkeypatch, few):
    monkeypatch.setattr(ranks, "FEW_ROWS", few)
    monkeypatch.setattr(ranks, "BUCKETS", 8)
    rnd = random.Random(7)
    groups = {
        "even": [float(k) for k in range(500)],
        "ties": [rnd.choice([1.0, 2.0, 2.5]) for _ in range(300)],
        "tail": [rnd.random() ** -3 for _ in range(300)] + [1e300, -1e300],
        "one": [5.0],
        "odd": [float("inf"), float("nan"), -0.0, 0.0, 1.0, float("-inf")] * 3,
    }
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    wanted = [(g, r) for g, vs in groups.items() for r in {0, len(vs) // 3, len(vs) // 2, len(vs) - 1, len(vs)}]
    got = {(r.g, r.r): repr(r.v + 0.0) for r in ranks.values_at_ranks(values, spark.createDataFrame(wanted, "g string, r long")).collect()}
    ordered = {g: sorted(vs, key=lambda v: (v != v, v)) for g, vs in groups.items()}
    assert got == {(g, r): repr(ordered[g][r] + 0.0) for g, r in wanted if r < len(ordered[g])}


def test_large_whole_numbers(spark, monkeypatch):
    monkeypatch.setattr(ranks, "FEW_ROWS", 5)
    rnd = random.Random(3)
    keys = sorted({rnd.randint(-(2**63), 2**63 - 1) for _ in range(400)})
    values = spark.createDataFrame([(0, k) for k in keys], "g int, v long")
    got = ranks.values_at_ranks(values, spark.range(0, 400, 7).selectExpr("0 AS g", "id AS r")).collect()
    assert {r.r: r.v for r in got} == {r: keys[r] for r in range(0, 400, 7)}
