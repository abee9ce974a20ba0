"""Maximum matching against a brute-force search on small made-up journals."""

import itertools
import random
from decimal import Decimal

from tablerecon.operators.matching import max_matching

SCHEMA = "j string, acct bigint, amt decimal(18,2), base double"


def ok(x, y):
    if x[1] != y[1]:
        return False
    for a, b, exact in ((x[2], y[2], True), (x[3], y[3], False)):
        if a is None or b is None:
            if not (a is None and b is None):
                return False
            continue
        if not exact and (a != a or b != b):
            if not (a != a and b != b):
                return False
            continue
        if not (a == b or abs(a - b) <= (Decimal("0.01") if exact else 0.01)):
            return False
    return True


def brute(e, a):
    best = 0
    for perm in itertools.permutations(range(len(a)), min(len(e), len(a))):
        best = max(best, sum(1 for i, j in enumerate(perm) if ok(e[i], a[j])))
    if len(e) > len(a):
        for perm in itertools.permutations(range(len(e)), len(a)):
            best = max(best, sum(1 for j, i in enumerate(perm) if ok(e[i], a[j])))
    return best


import pytest


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    amts = [Decimal("1.00"), Decimal("1.01"), Decimal("1.02"), Decimal("1.05"), Decimal("2.00"), None]
    bases = [1.0, 1.005, 1.012, 1.05, float("nan"), None]
    e, a = [], []
    for j in range(12):
        for side in (e, a):
            for _ in range(rng.randint(0, 4)):
                side.append((f"J{j}", rng.choice([1, 2, None]), rng.choice(amts), rng.choice(bases)))
    got = {r["j"]: (r["expected_rows"], r["actual_rows"], r["matched"]) for r in
           max_matching(spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA), "j", ["acct"], ["amt", "base"]).collect()}
    for j in {r[0] for r in e + a}:
        ej = [r for r in e if r[0] == j]
        aj = [r for r in a if r[0] == j]
        assert got[j] == (len(ej), len(aj), brute(ej, aj)), j


@pytest.mark.parametrize("seed", [5, 6])
def test_one_differing_measure_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [1.0, 1.004, 1.012, 1.02, 1.03, float("nan"), None, float("inf")]
    e, a = ([(f"J{j}", 1, Decimal("1.00"), rng.choice(values)) for j in range(12) for _ in range(rng.randint(1, 5))] for _ in "ea")
    found = max_matching(spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA), "j", ["acct"], ["amt", "base"]).collect()
    assert {r["j"]: r["matched"] for r in found} == {f"J{j}": brute([r for r in e if r[0] == f"J{j}"], [r for r in a if r[0] == f"J{j}"]) for j in range(12)}


def test_many_close_values_in_one_part(spark):
    # About 450 million pairs are within tolerance.
    amounts = spark.range(50_000).selectExpr("'J' AS j", "1L AS acct", "CAST(1 AS DECIMAL(18,2)) AS amt", "id * 1e-7D AS base")
    shifted = amounts.selectExpr("j", "acct", "amt", "base + 0.012D AS base")
    row = max_matching(amounts, shifted, "j", ["acct"], ["amt", "base"]).first()
    # The lowest 20,000 values have no partner, give or take rounding at the bound.
    assert (row["expected_rows"], row["actual_rows"]) == (50_000, 50_000) and abs(row["matched"] - 30_000) <= 1
